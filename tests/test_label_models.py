"""Models that learn labels: buyers who come back, and labelled images."""

import datetime as dt
import random

import numpy as np

from tessera.plans import image_classifier, repeat_purchase
from tests.test_image_folder import png

BUYS = "customer_id long, transaction_date string, list_price float, online_order string"
PEOPLE = "customer_id long, property_valuation int, owns_car string, dob string"


def test_buyers_who_come_back(spark, tmp_path):
    rnd, first, buys = random.Random(3), dt.date(2017, 1, 1), []
    text = lambda day: f"{day.day}.{day.month:02d}.{day.year}"
    for customer in range(300):  # the even ones buy every three weeks, the others stop in spring
        for day in range(rnd.randrange(20), 360 if customer % 2 == 0 else 90, 21):
            buys.append((customer, text(first + dt.timedelta(day)), 10.0, rnd.choice(["True", "False", None])))
    buys += [(0, text(first + dt.timedelta(360)), None, None), (1, "31.02.2018", 5.0, "True"), (999, "5.5.2017", 5.0, "True"), (None, "1.1.2017", 1.0, "True")]
    people = [(c, rnd.choice([None, 3]), rnd.choice([None, "Yes", "No"]), rnd.choice([None, "1980-02-03", "1843-12-21", "odd"])) for c in range(301)]
    frames = spark.createDataFrame(buys, BUYS), spark.createDataFrame([*people, people[4]], PEOPLE)
    rows = repeat_purchase.repeat_purchase_model_df(*frames, str(tmp_path)).collect()
    assert 30 < len(rows) == len({r["customer_id"] for r in rows}) < 100
    assert all(r["label"] == 1 - r["customer_id"] % 2 and (r["probability"] > 0.5) == bool(r["label"]) for r in rows)
    assert spark.read.parquet(str(tmp_path / "upcoming")).count() == 300
    # What test customers do after the cut changes no probability.
    test = {r["customer_id"] for r in rows}
    late = lambda r: r[0] in test and r[1][-7:] in ("11.2017", "12.2017") and r[1] != text(first + dt.timedelta(360))
    again = repeat_purchase.repeat_purchase_model_df(spark.createDataFrame([r for r in buys if not late(r)], BUYS), frames[1], str(tmp_path / "again"))
    assert {r["customer_id"]: round(r["probability"], 6) for r in again.collect()} == {r["customer_id"]: round(r["probability"], 6) for r in rows}


def test_no_dated_purchases(spark, tmp_path):
    frames = spark.createDataFrame([(1, "soon", 1.0, "True")], BUYS), spark.createDataFrame([], PEOPLE)
    assert repeat_purchase.repeat_purchase_model_df(*frames, str(tmp_path)).collect() == []


def test_images_are_told_apart_by_texture(spark, tmp_path):
    made, rows = np.random.default_rng(2), []
    for i in range(120):
        high, wide, channels = made.integers(12, 30), made.integers(12, 30), (1, 3)[i % 2]
        picture = np.full((high, wide, channels), made.integers(50, 200))
        if i % 3 == 0:
            picture[:, ::2] += 40
        elif i % 3 == 1:
            picture += made.integers(0, 50, (high, wide, 1))
        rows.append((i, f"images/{('train', 'train', 'test')[i // 40]}/{('Two words', 'noise', 'flat')[i % 3]}/{i}.png", png(picture, [1] * high)))
    one_pixel = png(np.zeros((1, 1, 1), int), [0])
    rows += [(200, "images/test/unseen/a.png", one_pixel), (201, "images/test/flat/b.png", b"text"), (202, "c.png", one_pixel), (203, None, None)]
    files = spark.createDataFrame(rows, "file_id long, path string, content binary")
    got = image_classifier.image_classifier_df(files, str(tmp_path / "all")).collect()
    assert sorted(r["file_id"] for r in got) == [*range(80, 120), 200]
    assert all(r["label"] == r["predicted_label"] and 0 < r["probability"] <= 1 for r in got if r["file_id"] < 200)
    report = {(r["measure"], r["label"]): r["value"] for r in spark.read.parquet(str(tmp_path / "all/report")).collect()}
    assert report["accuracy", None] == 40 / 41 and report["roc_auc", "noise"] == 1
    assert image_classifier.image_classifier_df(files.where("file_id > 100"), str(tmp_path / "none")).collect() == []
