import os
import random
import struct
import zlib

import numpy as np
import pytest

from tessera.plans import image_folder


def png(pixels: np.ndarray, rules: list[int]) -> bytes:
    """Write an image, row ``y`` filtered by ``rules[y]``, one byte at a time."""
    height, width, channels = pixels.shape
    line = pixels.reshape(height, -1).astype(int)
    at = lambda y, x: int(line[y, x]) if y >= 0 and x >= 0 else 0
    data = bytearray()
    for y in range(height):
        data.append(rules[y])
        for x in range(width * channels):
            a, b, c = at(y, x - channels), at(y - 1, x), at(y - 1, x - channels)
            closest = min((a, b, c), key=lambda v: abs(a + b - c - v))
            data.append((at(y, x) - [0, a, b, (a + b) // 2, closest][rules[y]]) % 256)
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (image_folder.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0 if channels == 1 else 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(data))) + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def pictures():
    rnd, made = random.Random(1), np.random.default_rng(1)
    return [made.integers(0, 256, (rnd.randint(2, 20), rnd.randint(2, 20), rnd.choice((1, 3)))) for _ in range(30)]


def test_pixels_survive_all_filters(pictures):
    rnd = random.Random(2)
    read = [image_folder.read_png(png(p, [rnd.randrange(5) for _ in p])) for p in pictures]
    assert all((a == b).all() for a, b in zip(image_folder.restore_pixels(read), pictures, strict=True))


def test_sharpness_by_hand():
    grey = np.array([[0, 10], [20, 70]])[..., None]
    wanted = np.var([2 * 10 + 2 * 20 - 0, 2 * 0 + 2 * 70 - 40, 2 * 0 + 2 * 70 - 80, 2 * 10 + 2 * 20 - 280])
    assert image_folder.sharpness(grey) == pytest.approx(wanted)


def test_reports_keep_images_and_list_the_rest(spark, tmp_path, pictures):
    flat, noisy = png(np.full((9, 9, 3), 80), [4] * 9), png(pictures[0], [1] * len(pictures[0]))
    damaged = noisy[:40] + bytes([noisy[40] ^ 1]) + noisy[41:]
    rows = [(1, "images/train/Two words/a.PNG", flat), (2, "images/train/b/b.png", noisy), (3, "images/train/b/c.txt", noisy),
            (4, "b/d.png", flat), (5, "images/test/b/e.png", noisy[:-5]), (6, "images/test/b/f.png", b""), (7, "images/test/b/g.png", None),
            (8, "images/test/b/h.png", b"text"), (9, "images/test/b/i.png", damaged), (10, None, flat)]
    spark.createDataFrame(rows, "file_id long, path string, content binary").write.parquet(str(tmp_path / "images.parquet"))
    index = image_folder.image_folder_index(spark, str(tmp_path), str(tmp_path / "index"))
    assert {r["file_id"]: (r["split"], r["label"], r["channels"]) for r in index.collect()} == {
        1: ("train", "Two words", 3), 2: ("train", "b", pictures[0].shape[2]), 3: ("train", "b", pictures[0].shape[2]), 4: (None, "b", 3), 10: (None, None, 3)}
    assert sorted(r["file_id"] for r in spark.read.parquet(str(tmp_path / "index/undecodable")).collect()) == [5, 6, 7, 8, 9]
    report = image_folder.image_dataset_report(spark, str(tmp_path), str(tmp_path / "report"))
    assert {(r["split"], r["label"]): (r["images"], r["share"], r["blurry"]) for r in report.collect()} == {
        ("train", "Two words"): (1, pytest.approx(1 / 3), 1), ("train", "b"): (2, pytest.approx(2 / 3), 0), (None, "b"): (1, 0.5, 1), (None, None): (1, 0.5, 1)}
    assert sorted(r["file_id"] for r in spark.read.parquet(str(tmp_path / "report/blurry")).collect()) == [1, 4, 10]
    assert spark.read.parquet(str(tmp_path / "report/sizes")).groupBy().sum("images").first()[0] == 5


def test_whole_table(spark, sf001):
    index = image_folder.image_folder_index(spark, sf001)
    files = spark.read.parquet(os.path.join(sf001, "images.parquet")).count()
    assert 0.95 * files <= index.count() < files


def test_repeated_pictures_are_found_however_they_are_stored(spark, pictures):
    grey, colour = np.full((6, 5, 1), 9), np.full((6, 5, 3), 9)
    noisy = pictures[0]
    one, other = png(noisy, [0] * len(noisy)), png(noisy, [4] * len(noisy))
    rows = [(5, "images/train/a/x.png", one), (3, "images/valid/a/y.txt", other), (9, "images/test/B/z.png", one), (1, "images/train/a/g.png", png(grey, [0] * 6)),
            (2, "images/train/a/c.png", png(colour, [0] * 6)), (4, "c.png", png(colour, [2] * 6)), (6, "images/train/a/t.png", b"text"),
            (7, "images/train/a/u.png", b"text"), (8, None, None), (10, "images/train/a/w.png", png(np.full((5, 6, 1), 9), [0] * 5))]
    got = image_folder.repeated_images_df(spark.createDataFrame(rows, "file_id long, path string, content binary")).collect()
    assert sorted(tuple(r) for r in got) == [(2, 2, ["train"], ["a"], False, False), (3, 3, ["test", "train", "valid"], ["B", "a"], True, True)]
