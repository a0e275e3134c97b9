import json
import struct
import zlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import files


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_read_delimited_markers_types_and_dates(spark, tmp_path):
    p = _write(tmp_path / "t.csv", "id;amount;day\n1;2.5;3.1.2017\n2;NA;31.12.2017\n3;-;bad\n4;;1.2.2017\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("day", T.StringType())])
    rows = files.read_delimited(spark, p, schema, sep=";", null_values=["", "NA", "-"], date_columns=["day"]) \
        .orderBy("id").collect()
    assert [r["amount"] for r in rows] == [2.5, None, None, None]
    assert [str(r["day"]) if r["day"] else None for r in rows] == ["2017-01-03", "2017-12-31", None, "2017-02-01"]


def test_read_whitespace_plain_and_joined(spark, tmp_path):
    plain = _write(tmp_path / "a.txt", "1 2  3\n\n4\t5 6\n")
    got = [tuple(r) for r in files.read_whitespace(spark, plain, ["a", "b", "c"]).collect()]
    assert sorted(got) == [(1.0, 2.0, 3.0), (4.0, 5.0, 6.0)]
    d = tmp_path / "joined"
    d.mkdir()
    _write(d / "x.txt", "preamble line\nsecond preamble\n1 2\n3\n4 5\n6\n")
    _write(d / "y.txt", "p\nq\n7 8\n9\n")
    got = [tuple(r) for r in files.read_whitespace(spark, str(d), ["a", "b", "c"], skip=2, lines_per_record=2).collect()]
    assert sorted(got) == [(1.0, 2.0, 3.0), (4.0, 5.0, 6.0), (7.0, 8.0, 9.0)]


def test_read_json_matrix(spark, tmp_path):
    p = _write(tmp_path / "m.json", json.dumps({"data": [[1, 2], [3, 4], [5, 6]], "target": [0, 1, 1]}, indent=2))
    rows = files.read_json_matrix(spark, p).orderBy("row").collect()
    assert [(r["row"], list(r["features"]), r["target"]) for r in rows] == \
        [(0, [1.0, 2.0], 0), (1, [3.0, 4.0], 1), (2, [5.0, 6.0], 1)]


def test_read_sequence_records(spark, tmp_path):
    # Made-up records for the test.
    p = _write(tmp_path / "s.fa", ">Homo|A1|H2A|v1 some words\nMSGR GKQ\nGGKA\n>Mus|B2|H3|v2\nPTKK\n>Bare|C3|H4|\n")
    rows = {r["accession"]: r for r in files.read_sequence_records(spark, p).collect()}
    assert rows["A1"]["sequence"] == "MSGRGKQGGKA" and rows["A1"]["species"] == "Homo"
    assert rows["B2"]["histone_type"] == "H3" and rows["B2"]["sequence"] == "PTKK"
    assert rows["C3"]["variant"] == "" and rows["C3"]["sequence"] == "" and len(rows) == 3


def _png(width, height, value):
    raw = b"".join(b"\x00" + bytes([value]) * width for _ in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_read_image_dir_labels_and_skips_broken(spark, tmp_path):
    for label, n in (("cat", 2), ("dog", 1)):
        (tmp_path / label).mkdir()
        for i in range(n):
            (tmp_path / label / f"{i}.png").write_bytes(_png(3, 2, 40 * (i + 1)))
    # A deliberately corrupted file, made up for the test.
    (tmp_path / "dog" / "broken.png").write_bytes(b"not an image")
    imgs = files.read_image_dir(spark, str(tmp_path)).collect()
    assert sorted(r["label"] for r in imgs) == ["cat", "cat", "dog"]
    assert all(r["height"] == 2 and r["width"] == 3 and r["n_channels"] == 1 for r in imgs)
    listed = files.list_image_files(spark, str(tmp_path)).collect()
    assert len(listed) == 4


def test_writers_round_trip_and_views(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, label string")
    files.write_delimited(df, str(tmp_path / "out"), sep="\t")
    files.write_delimited(df, str(tmp_path / "out"), sep="\t", mode="append")
    back = spark.read.option("sep", "\t").option("header", "true").csv(str(tmp_path / "out"))
    assert back.count() == 6
    files.write_predictions(df, str(tmp_path / "pred"), "id", "label", fmt="json")
    assert sorted(r["id"] for r in spark.read.json(str(tmp_path / "pred")).collect()) == [1, 2, 3]
    names = files.register_views(spark, {"v_left": df, "v_right": df.filter(F.col("id") > 1)})
    assert {"v_left", "v_right"} <= set(names)
    assert spark.sql("SELECT count(*) FROM v_left JOIN v_right USING (id)").first()[0] == 2
    assert "v_left" not in files.drop_views(spark, ["v_left", "v_right"])
