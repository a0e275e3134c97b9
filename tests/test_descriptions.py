from collections import Counter

import pytest

from tessera.plans import retail
from tessera.plans.sequences import malformed_sequence_records, sequence_records_df
from tessera.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_online_share_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(retail.online_share_pivot(spark, root), root, retail.ONLINE_SHARE_PIVOT_SQL)


def test_text_columns_match_a_plain_count(spark, odd):
    want = {}
    for table in ("shoppers", "purchases"):
        df = read_table(spark, odd, table)
        rows = df.collect()
        for name, kind in df.dtypes:
            if kind == "string":
                n = Counter(r[name] for r in rows if r[name] is not None)
                top = min(n, key=lambda v: (-n[v], v), default=None)
                want[table, name] = (n.total(), len(n), top, n.get(top))
    got = {(r[0], r[1]): tuple(r)[2:] for r in retail.text_column_summary(spark, odd).collect()}
    assert got == want


def test_column_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "a string")
    assert tuple(retail.text_columns(df, "t").first()) == ("t", "a", 0, 0, None, None)


def test_sequence_records(spark):
    rows = [  # made up for the test
        (1, ">Homo|A1|H3|\nMK-x\r\n A*\t\n\n"), (2, ">a|b|c|d some | text\rAB\rC"), (3, ">a|b|c\nAB"), (4, ">a|b|c|d|e\nAB"), (5, ">a|b|c|d")]
    records = spark.createDataFrame(rows, "record_id long, record string")
    assert [tuple(r) for r in sequence_records_df(records).sort("record_id").collect()] == [
        (1, "Homo", "A1", "H3", "", "MK-xA*"), (2, "a", "b", "c", "d", "ABC"), (5, "a", "b", "c", "d", "")]
    assert [tuple(r) for r in malformed_sequence_records(records).sort("record_id").collect()] == [(3, "a|b|c"), (4, "a|b|c|d|e")]
