"""Visible text of web pages, laid out as a reader would see it.

A tree is built from the tags, with the tags that authors may leave out implied; what stands
between the cells of a table moves out before it, as in browsers. Then the tree is rendered:
hidden parts are skipped, blocks start on lines of their own, list items get their marks and
indents, preformatted text keeps its spacing, and the cells of a table are padded to common
column widths.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.arrays import column_texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noembed noframes xmp iframe".split())
HIDDEN = set("head script style template noscript title meta link base noframes noembed iframe object "
             "audio video canvas datalist param source track area".split())
#: Elements inside a drawing or formula are named after it, as in "svg text", since their names mean nothing elsewhere.
HIDDEN |= {f"svg {name}" for name in "title desc metadata defs symbol clippath mask pattern marker".split()}
HIDDEN |= {"math annotation", "math annotation-xml", "math mphantom"}
_DRAWN_TEXT = {"svg text", "svg tspan", "svg textpath", "svg a", "svg foreignobject"}
#: Parts of drawings and formulas that hold usual elements, and usual elements that end a drawing or formula elsewhere.
_HOLDS_HTML = {"svg foreignobject", "svg desc", "svg title", "math mi", "math mo", "math mn", "math ms", "math mtext", "math annotation-xml"}
_ENDS_DRAWING = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
                    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table ul".split())
#: Blocks with an empty line before and after.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
#: Start tags that end an open element, unless one of the fences stands between.
_ITEM_FENCE = {"ul", "ol", "menu"}
CLOSED_BY = {
    "li": ({"li"}, _ITEM_FENCE), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
_SECTIONS = {"thead", "tbody", "tfoot"}
_CELLS = {"td", "th"}
_TABLE_PARTS = _SECTIONS | _CELLS | {"caption", "colgroup", "col", "tr"}
#: Elements that hold only parts of a table.
_BETWEEN_CELLS = _SECTIONS | {"table", "colgroup", "tr"}
_PARAGRAPH_FENCE = {"button", "td", "th", "caption", "table", "object", "template"}
_FENCED_ENDS = {"table", "td", "th", "caption", "body", "html"}

_SPACE = r"[ \t\n\f\r]"
_NAME = re.compile(r"</?([a-zA-Z][^ \t\n\f\r/>]*+)")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+>?", re.S)
_TAG_END = re.compile(r"[ \t\n\f\r/]*+>")
#: A name and perhaps a value. A quote opens a value only right after the equals sign.
_ATTRIBUTE = re.compile(rf"(?:{_SPACE}|/)*+([^ \t\n\f\r/>][^ \t\n\f\r/>=]*+)"
                        rf"(?:{_SPACE}*+=(?:{_SPACE})*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^ \t\n\f\r>]*+)))?+")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Inputs that show something else than their value.
_WITHOUT_VALUE = {"hidden", "checkbox", "radio", "password", "file", "range", "color", "image"}


@dataclass(slots=True)
class Element:
    """A tag with its attributes; children are elements and strings."""
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


def read_tag(html: str, at: int) -> tuple[str, dict[str, str], bool, int] | None:
    """Name, attributes, closing slash and end of the tag that starts at ``at``; None if it never ends."""
    name = _NAME.match(html, at)
    at, attributes = name.end(), {}
    while not (end := _TAG_END.match(html, at)):
        found = _ATTRIBUTE.match(html, at)
        if not found or found.end() == len(html):
            return None
        attributes.setdefault(found[1].lower(), unescape(found[2] or found[3] or found[4] or ""))
        at = found.end()
    return name[1].lower(), attributes, end[0].endswith("/>"), end.end()


class _OpenElements(list):
    """Open elements, outermost first, with the places of every name, so that no search walks through them."""

    def __init__(self, root: Element):
        super().__init__([root])
        self.places: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        self.places.setdefault(element.name, []).append(len(self))
        self.append(element)

    def cut(self, size: int) -> None:
        """Close all elements from place ``size`` on."""
        while len(self) > size:
            self.places[self.pop().name].pop()

    def innermost(self, names: Iterable[str]) -> int:
        """Place of the last open element with one of the names, or 0."""
        return max((p[-1] for n in names if (p := self.places.get(n))), default=0)


def parse(html: str) -> Element:
    """Tree of a page, with implied tags; unclosed and stray tags do no harm.

    A tag that never ends takes the rest of the page with it, as in browsers.
    """
    root = Element("html")
    stack, at = _OpenElements(root), 0

    def close(names: set[str], fences: set[str]) -> None:
        if (place := stack.innermost(names)) > stack.innermost(fences):
            stack.cut(place)

    def innermost(*names: str) -> int:
        return stack.innermost(names)

    def add(node: Element | str) -> None:
        """Put a node into the open element, or before the table if it stands between cells."""
        if isinstance(node, str) and stack[-1].name.partition(" ")[0] == "svg" and stack[-1].name not in _DRAWN_TEXT:
            return
        if stack[-1].name in _BETWEEN_CELLS and (node.strip() if isinstance(node, str) else node.name not in _TABLE_PARTS):
            stack[innermost("table") - 1].children.insert(-1, node)  # an open table is its parent's last child
        else:
            stack[-1].children.append(node)

    def open_part(name: str) -> bool:
        """Close what a part of a table ends and imply its row; False outside of tables."""
        at = innermost("table", "template")
        if not at or stack[at].name == "template":
            return False
        at += 1
        if name in _CELLS or name == "tr":
            at += at < len(stack) and stack[at].name in _SECTIONS
        if name in _CELLS:
            at += at < len(stack) and stack[at].name == "tr"
        stack.cut(at)
        if name in _CELLS and stack[-1].name != "tr":
            add(row := Element("tr"))
            stack.push(row)
        return True

    while at < len(html):
        start = html.find("<", at)
        if start != at:
            add(unescape(html[at:start if start >= 0 else len(html)]))
            if start < 0:
                break
        if skipped := _COMMENT.match(html, start):
            at = skipped.end()
            continue
        if not _NAME.match(html, start):
            add("<")
            at = start + 1
            continue
        if not (tag := read_tag(html, start)):
            break
        name, attributes, closed, at = tag
        if html[start + 1] == "/":
            close({name, f"svg {name}", f"math {name}"}, {"table", "template"} if name in _TABLE_PARTS else
                  _FENCED_ENDS - {name} if name not in ("table", "body", "html") else set())
            continue
        around = stack[-1].name.partition(" ")[0]
        if around in ("svg", "math") and stack[-1].name not in _HOLDS_HTML:
            if name in _ENDS_DRAWING:
                close({"svg", "math"}, set())
            else:
                name = f"{around} {name}"
        if name == "html" or name == "form" and stack[-1].name in _BETWEEN_CELLS or name in _TABLE_PARTS and not open_part(name):
            continue
        if name == "table" and stack[outer := innermost("table", "td", "th", "caption", "template")].name == "table":
            stack.cut(outer)
        if name in ("select", "input", "textarea") and (outer := innermost("select")):
            stack.cut(outer)
            if name == "select":
                continue
        if name in CLOSED_BY:
            close(*CLOSED_BY[name])
        if name in BLOCKS:
            close({"p"}, _PARAGRAPH_FENCE)
        if stack[-1].name == "head" and name not in HIDDEN:
            stack.cut(len(stack) - 1)
        element = Element(name, attributes)
        add(element)
        if closed and name.partition(" ")[0] in ("svg", "math"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[ \t\n\f\r/>])", re.I).search(html, at)
            element.children.append(html[at:end.start() if end else len(html)])
            tag = end and read_tag(html, end.start())
            at = tag[3] if tag else len(html)
        elif name not in VOID:
            stack.push(element)
    return root


def displayed(element: Element) -> bool:
    """Whether the element takes part in the page; its own visibility is another matter."""
    a = element.attributes
    return not (element.name in HIDDEN or "hidden" in a and a["hidden"].lower() != "until-found"
                or a and _NO_DISPLAY.search(a.get("style", "")) or element.name.startswith("svg ") and a.get("display") == "none"
                or element.name == "dialog" and "open" not in a)


def _seen(element: Element, inherited: bool) -> bool:
    """Whether the element's own text is visible: hidden elements may hold visible ones."""
    stated = _VISIBILITY.findall(element.attributes.get("style", "")) or element.name.startswith("svg ") and [
        element.attributes.get("visibility", "")]
    return stated[-1].lower() == "visible" if stated and stated[-1] else inherited


def text_width(text: str) -> int:
    """Columns that a text takes on a fixed-width screen."""
    return len(text) if text.isascii() else sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of rendered text; collapses white space and remembers wanted empty lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []  # parts of the unfinished line, none of them empty
        self.gap = False

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
            self._put(first)
            for line in rest:
                self.lines.append("".join(self.line).rstrip())
                self.line = [line] if line else []
            return
        text = _BLANKS.sub(" ", text)
        self._put(text[1:] if text[:1] == " " and (not self.line or self.line[-1][-1] == " ") else text)

    def _put(self, text: str) -> None:
        if text and self.gap and not self.line:
            if self.lines and self.lines[-1]:
                self.lines.append("")
            self.gap = False
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.line)
        if always or line.strip():
            self.lines.append(line.rstrip())
        self.line = []

    def block(self, lines: list[str], first: str = "", other: str = "") -> None:
        """Add finished lines, the first with its own margin."""
        self.end_line()
        for i, line in enumerate(lines):
            self._put((first if i == 0 else other if line else "") + line)
            self.end_line(True)

    def finished(self) -> list[str]:
        self.end_line()
        first = next((i for i, line in enumerate(self.lines) if line), len(self.lines))
        while len(self.lines) > first and not self.lines[-1]:
            self.lines.pop()
        return self.lines[first:]


def _table_rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and displayed(child):
            if child.name == "tr":
                yield child
            elif child.name in ("thead", "tbody", "tfoot"):
                yield from _table_rows(child)


def _table(element: Element, page: Page) -> None:
    """Captions, then rows of cells padded to the widths of their columns."""
    rest = [c for c in element.children if isinstance(c, str) and c.strip() or isinstance(c, Element)
            and c.name not in ("tr", "thead", "tbody", "tfoot", "colgroup", "col") and displayed(c)]
    for child in rest:
        page.block(_rendered(Element("div", {}, [child])))
    rows, below = [], {}
    for row in _table_rows(element):
        cells: list[list[str]] = []

        def fill() -> None:
            while below.get(len(cells), 0) > 0:
                below[len(cells)] -= 1
                cells.append([""])
        for cell in (c for c in row.children if isinstance(c, Element) and c.name in ("td", "th") and displayed(c)):
            fill()
            span = lambda name: min(int(v), 1000) if (v := cell.attributes.get(name, "").strip()).isdecimal() and int(v) else 1
            for i in range(span("colspan")):
                below[len(cells)] = span("rowspan") - 1
                cells.append(_rendered(Element("div", {}, cell.children)) or [""] if i == 0 else [""])
        fill()
        rows.append(cells)
    widths = [max((text_width(line) for r in rows if i < len(r) for line in r[i]), default=0) for i in range(max(map(len, rows), default=0))]
    for cells in rows:
        for n in range(max(map(len, cells), default=0)):
            parts = [cell[n] if n < len(cell) else "" for cell in cells]
            line = "  ".join(p + " " * (w - text_width(p)) for p, w in zip(parts, widths)).rstrip()
            if line:
                page.block([line])


def _inner_text(element: Element) -> str:
    """Visible text of an element on one line."""
    parts, work = [], list(reversed(element.children))
    while work:
        node = work.pop()
        if isinstance(node, str):
            parts.append(node)
        elif displayed(node):
            work.extend(reversed(node.children))
    return _BLANKS.sub(" ", "".join(parts)).strip()


def _select(element: Element, page: Page) -> None:
    """All options of a list box, one a line; otherwise the selected option, or else the first."""
    size = element.attributes.get("size", "").strip()
    listed = "multiple" in element.attributes or size.isdecimal() and int(size) > 1
    options, work = [], list(reversed(element.children))
    while work:
        node = work.pop()
        if isinstance(node, str) or listed and not displayed(node):
            continue
        if node.name == "option" or node.name == "optgroup" and listed:
            options.append(node)
        if node.name != "option":
            work.extend(reversed(node.children))
    if not listed:
        options = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    texts = [o.attributes.get("label") or (_inner_text(o) if o.name == "option" else "") for o in options]
    if listed:
        page.block([t for t in texts if t])
    else:
        page.write("".join(texts))


def _rendered(element: Element) -> list[str]:
    page = Page()
    _render(element, page)
    return page.finished()


def _render(top: Element, page: Page) -> None:
    """Write an element's children; a stack of open elements takes any depth of inline nesting."""
    work: list = [(c, False) for c in reversed(top.children)]
    keep = top.name in ("pre", "textarea")
    while work:
        node, preformatted = work.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            page.write(node, keep or preformatted)
        elif not displayed(node):
            continue
        elif node.name == "br":
            page.end_line(True)
        elif node.name == "hr":
            page.end_line()
        elif node.name == "img":
            page.write(node.attributes.get("alt", ""))
        elif node.name == "input":
            kind = node.attributes.get("type", "text").lower()
            if kind not in _WITHOUT_VALUE or kind == "image":
                page.write(node.attributes.get("alt" if kind == "image" else "value", ""))
        elif node.name == "select":
            _select(node, page)
        elif node.name in ("table", "ul", "ol", "menu"):
            page.end_line()
            page.gap |= top.name != "li"
            _table(node, page) if node.name == "table" else _list(node, page)
            page.end_line()
            page.gap |= top.name != "li"
        else:
            inner = preformatted or node.name in ("pre", "textarea")
            if node.name in BLOCKS:
                page.end_line()
                page.gap |= node.name in SPACED

                def after(spaced: bool = node.name in SPACED) -> None:
                    page.end_line()
                    page.gap |= spaced
                work.append((after, False))
            if node.name == "svg text":  # each text of a drawing has a place of its own
                page.write(" ")
                work.append((" ", False))
            work.extend((c, inner) for c in reversed(node.children))


def _list(element: Element, page: Page) -> None:
    """List items with bullets or numbers, continued lines and inner lists indented."""
    start = element.attributes.get("start", "").strip()
    number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
    for child in element.children:
        if isinstance(child, str):
            if child.strip():
                page.block([_BLANKS.sub(" ", child).strip()])
        elif displayed(child):
            mark = f"{number}. " if element.name == "ol" else "- "
            if child.name == "li":
                page.block(_rendered(child) or [""], mark, " " * len(mark))
                number += 1
            else:
                page.block(_rendered(Element("div", {}, [child])), "  ", "  ")


#: Deepest nesting of lists and tables that is laid out; deeper parts are rendered as plain blocks.
DEEPEST = 60


def _settle(root: Element) -> None:
    """Take out invisible text and closed details, and turn lists and tables below DEEPEST others into plain blocks."""
    work = [(root, 0, True)]
    while work:
        element, depth, seen = work.pop()
        seen = _seen(element, seen)
        if element.name in ("table", "ul", "ol", "menu"):
            depth += 1
            if depth > DEEPEST:
                element.name = "div"
        elif depth > DEEPEST and element.name in ("li", "td", "th", "tr"):
            element.name = "div"
        if element.name == "details" and "open" not in element.attributes:
            element.children = [c for c in element.children if isinstance(c, Element) and c.name == "summary"][:1]
        if not seen:
            element.children = [c for c in element.children if isinstance(c, Element) and (
                c.name not in ("img", "input", "select") or _seen(c, False))]
        work.extend((c, depth, seen) for c in element.children if isinstance(c, Element))


def page_text(html: str) -> str:
    """All visible text of a page."""
    root = parse(html)
    _settle(root)
    return "\n".join(line.replace("\xa0", " ") for line in _rendered(root))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each row (null html: empty text); repeated rows all stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                yield pa.record_batch({"page_id": part.column(0), "url": part.column(1), "text": pa.array(
                    [page_text(h) for h in column_texts(part.column(2))], pa.string())})
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
