from pyspark.sql import functions as F

from tessera.plans import sequences
from tessera.sources.tables import table_path


def test_types_are_told_from_symbols_of_any_case(spark, sf001, tmp_path):
    out = str(tmp_path / "plain")
    got = {r["record_id"]: (r["label"], r["predicted_type"]) for r in sequences.sequence_type_classifier(spark, sf001, out).collect()}
    records = spark.read.parquet(table_path(sf001, "sequences"))
    want = {r["record_id"]: r["type"] for r in sequences.sequence_records_df(records).where(
        "sequence != '' AND conv(substr(md5('42:' || accession), 1, 8), 16, 10) % 100 < 20").collect()}
    assert {i: label for i, (label, _) in got.items()} == want
    assert sum(label == guess for label, guess in got.values()) >= 0.9 * len(got)
    areas = spark.read.parquet(out + "/roc_auc").collect()
    assert {r["type"] for r in areas} >= {guess for _, guess in got.values()} and min(r["auc"] for r in areas if r["auc"] is not None) > 0.9
    # Lower-case symbols everywhere change nothing.
    text = F.regexp_extract("record", r"(?s)^([^\r\n]*)(.*)$", 1), F.lower(F.regexp_extract("record", r"(?s)^([^\r\n]*)(.*)$", 2))
    records.withColumn("record", F.concat(*text)).write.parquet(table_path(str(tmp_path), "sequences"))
    again = sequences.sequence_type_classifier(spark, str(tmp_path)).collect()
    assert {r["record_id"]: (r["label"], r["predicted_type"]) for r in again} == got


def test_malformed_records_are_set_apart(spark, tmp_path):
    rows = [(1, ">a|b|c|d text\nAC GT\r\nN"), (2, ">a|b|c\nACGT"), (3, ">a|b|c|d|e f|g"), (4, "")]  # made-up records
    spark.createDataFrame(rows, "record_id long, record string").write.parquet(table_path(str(tmp_path), "sequences"))
    good = sequences.sequence_records(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in good] == [(1, "a", "b", "c", "d", "ACGTN")]
    apart = spark.read.parquet(str(tmp_path / "out" / "malformed")).sort("record_id").collect()
    assert [tuple(r) for r in apart] == [(2, "a|b|c"), (3, "a|b|c|d|e f|g"), (4, "")]
