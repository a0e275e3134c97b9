import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm.line_dedup import drop_shared_lines, shared_line_report
from tests.llm.conftest import rows_of

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def kept_text(rows, min_chars=20, min_docs=3):
    """Plain version: rows are (doc_id, text)."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs
                or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


FOOTER = "All rights reserved by nobody"  # these texts are made up for the tests
TEXTS = [
    f"first\n{FOOTER}\nlast", f"{FOOTER.upper()}  \nother", f"\t{FOOTER}\r\n{FOOTER}", f"{FOOTER}\n\n", "", None, "\n\n",
    "É" * 20, "é" * 20, "É" * 20, "É" * 20 + " ", "short line\nshort line", "short line", "short line", "x" * 50_000 + "\n" + FOOTER,
    "only in two documents", "only in two documents", f"a {FOOTER} ", f"{FOOTER}\x00",
    "\n".join(f"line {i} of a long text with repeats {i % 7}" for i in range(500)),
]


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("position", F.lit("x"))
    want = kept_text(rows)
    got = drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert rows_of(got.select("doc_id", "text")) == sorted([w[:2] for w in want], key=str)
    return want


def test_equals_plain_version(spark):
    check(spark, list(enumerate(TEXTS)))
    check(spark, [(i % 11 if i % 5 else None, t) for i, t in enumerate(TEXTS * 2)])  # repeated and null ids
    check(spark, [(i, FOOTER + "\n" + str(i % 9) * 30) for i in range(3000)])  # lines above the share of very common ones
    check(spark, [(i, "\n".join(f"{(i * 31 + j) % 4999:020d}" for j in range(5))) for i in range(3000)])  # and below it
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_counts_lines(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in kept_text(rows)]
    assert rows_of(shared_line_report(spark, str(tmp_path))) == sorted(want, key=str)
