import time

import pytest

from tessera.llm.html_text import extract_text, page_text

CASES = [  # made up for the tests
    ("", ""), ("plain  text\n here", "plain text here"),
    ("<p>one<p>two", "one\n\ntwo"),
    ("<title>t</title><script>if (a<b) x('<p>')</script><div>a<b>b</b> c</div>d", "ab c\nd"),
    ("<div hidden>x</div><p style='color:red; display: none'>y</p><span style=visibility:hidden>z</span>seen<!-- no -->", "seen"),
    ("<ul><li>a<li>b<ol start=9><li>c<li>d</ol><li>e</ul>", "- a\n- b\n  9. c\n  10. d\n- e"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>", "name       n\nlong name  1\nx          22"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("<pre>a  b\n   c</pre>after", "a  b\n   c\n\nafter"),
    ("a<br>b<br><br>c", "a\nb\n\nc"), ("caf&eacute; &lt;b&gt; &amp; &copy;", "café <b> & ©"),
    ("<dl><dt>k<dd>v<dt>k2<dd>v2</dl>", "k\nv\nk2\nv2"),
    ("<p>open <b>bold", "open bold"), ("</p></div>stray", "stray"), ("1 < 2 and <", "1 < 2 and <"),
    ("<table><tr><td>日本<td>x<tr><td>abcd<td>y</table>", "日本  x\nabcd  y"),
    ("<h1>Head</h1>text<h2>Next</h2><div>a</div><div>b</div>", "Head\n\ntext\n\nNext\n\na\nb"),
    ("<head><meta charset=x><title>t</title><p>body", "body"),
    ("<table><thead><th>A<th>B</thead><tbody><td>1<td>2</table>", "A  B\n1  2"),
    ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<table><tr><form><td>x</td></form></tr></table>", "x"),
    ("<table><tr>lost<td>x</td><b>bold</b><td>y</td></tr>end</table>after", "lostboldend\n\nx  y\n\nafter"),
    ("<table><tr><td>a</tr>between<div>block<tr><td>b</table>", "between\nblock\n\na\nb"),
    ("<table><tr><td>a<table><tr><td>in</table>b<td>c</table>", "a   c\nin\nb"),
    ("<table><tr><td>a</td><table><tr><td>b</table>", "a\n\nb"), ("<td>no table</td> here", "no table here"),
    ("<table><template><tr><td>x</template><tr><td>y</table>", "y"),
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.", "so x=2."),
    ("<svg>old<title>t</title><g><path d='M0'/><text>Jan</text><text>Feb <tspan>2</tspan></text></g></svg><p>on", "Jan Feb 2\n\non"),
    ("copy <path> to <filter> it", "copy to it"), ("<svg class='x'/>a<svg><path d=M0><p>b", "a\n\nb"),
    ("<svg><foreignObject><div>in</div></foreignObject><defs><text>no</text></defs></svg>", "in"),
    ("<svg><style/><defs/><text/><text>a</text></svg>b<svg/>c", "a bc"),
    ("in <select><option>red<option selected>blue</select> or <select><option>one<option>two</select>", "in blue or one"),
    ("<select multiple><optgroup label=g><option>a<option>b</select>", "g\na\nb"),
    ("<p don't>Visible text isn't lost</p>", "Visible text isn't lost"), ("<a href=it's>kept</a> it's", "kept it's"),
    ('<img alt="5" tall"> high', "5 high"), ("<a title='>' href = \"x>y\">in</a>", "in"), ("<a href=x/>in</a>", "in"),
    ("a<!-->b<!--->c<!-- d --!>e<!-- > -->f</>g</ x>h<?php x>i<!doctype", "abcefghi"), ("<!-- open <p>x", ""),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b><img alt=no><i>no</i></div>!", "yes\n!"),
    ("<div style='display:none'>no<b style='visibility: visible'>no</b></div>!", "!"),
    ("<input type=email value=a@b.c> <input type=hidden value=x><input type=password value=x><input type=image alt=go value=x>", "a@b.c go"),
    ("<details><summary>More</summary>closed</details><details open><summary>Less</summary>open</details>", "More\nLess\nopen"),
    ("seen <a href='x", "seen"), ("seen <a <b>still</b>", "seen still"), ("<textarea>a</textarea x>b", "ab"), ("a < b <3 </ <", "a < b <3"),
]


@pytest.mark.parametrize("html,text", CASES)
def test_layout(html, text):
    assert page_text(html) == text


def test_deep_and_long_pages():
    assert page_text("<ul><li>" * 3000 + "x").count("x") == 1
    assert page_text("<b>" * 50_000 + "x") == "x"
    assert page_text("<p>word " * 20_000).count("word") == 20_000


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<b>x", "</i>", "<b></i>", "<td><div>", "<p><table><td><b><div>", "<", "<!--", "a='", "<a b='c' ", "<ul>", "</", "<!", "<svg><i>"])
def test_time_grows_with_length_only(piece):
    """No page stalls a task: ten times the length takes about ten times as long."""
    def seconds(copies):
        start = time.process_time()
        page_text("<p>" + piece * copies)
        return time.process_time() - start
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.05)


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None)], "page_id long, url string, html string")
    assert sorted((tuple(r) for r in extract_text(pages).collect()), key=str) == [(1, "u", "a"), (1, "u", "a"), (None, None, "")]
    assert extract_text(pages.limit(0)).count() == 0
