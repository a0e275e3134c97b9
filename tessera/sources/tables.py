"""Explicit schemas of the raw tables and a pruning-friendly Parquet reader.

Reading with a declared schema keeps jobs stable when a file's physical types
drift, and lets Catalyst push projections and filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _F, _D = T.LongType(), T.IntegerType(), T.StringType(), T.FloatType(), T.DoubleType()
_B, _SH, _BOOL = T.ByteType(), T.ShortType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_WEATHER_TEXT = ["tmax", "tmin", "tavg", "depart", "dewpoint", "wetbulb", "heat", "cool",
                 "sunrise", "sunset", "codesum", "snowfall", "preciptotal", "stnpressure",
                 "sealevel", "resultspeed", "resultdir", "avgspeed"]

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S), ("dob", _S),
        ("job_title", _S), ("job_industry_category", _S), ("wealth_segment", _S),
        ("deceased_indicator", _S), ("owns_car", _S), ("address", _S), ("postcode", _S),
        ("state", _S), ("country", _S), ("property_valuation", _I)),
    "purchases": _schema(
        ("transaction_id", _L), ("product_id", _I), ("customer_id", _L), ("transaction_date", _S),
        ("online_order", _S), ("order_status", _S), ("brand", _S), ("product_line", _S),
        ("product_class", _S), ("product_size", _S), ("list_price", _F), ("standard_cost", _F)),
    "chat_users": _schema(("user_id", _L), ("country", _S), ("language_code", _S), ("first_seen", _TS)),
    "chat_user_updates": _schema(("user_id", _L), ("country", _S), ("language_code", _S),
                                 ("updated_at", _TS)),
    "chat_actions": _schema(("id", _L), ("user_id", _L), ("timestamp", _TS), ("action", _S),
                            ("country", _S)),
    "chat_qa": _schema(("id", _L), ("user_id", _L), ("question", _S), ("answer", _S),
                       ("timestamp", _TS)),
    "unit_sales": _schema(("date", _DATE), ("store_nbr", _L), ("item_nbr", _I), ("units", _I)),
    "store_stations": _schema(("store_nbr", _L), ("station_nbr", _L)),
    "station_weather": _schema(("station_nbr", _L), ("date", _DATE), *[(c, _S) for c in _WEATHER_TEXT]),
    "quiz_questions": _schema(("question_id", _L), ("bundle_id", _L), ("correct_answer", _B),
                              ("part", _B), ("tags", _S)),
    "quiz_lectures": _schema(("lecture_id", _L), ("tag", _SH), ("part", _B), ("type_of", _S)),
    "quiz_answers": _schema(
        ("row_id", _L), ("timestamp", _L), ("user_id", _L), ("content_id", _I),
        ("content_type_id", _B), ("task_container_id", _I), ("user_answer", _B),
        ("answered_correctly", _B), ("prior_question_elapsed_time", _F),
        ("prior_question_had_explanation", _BOOL)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}

WEATHER_TEXT_COLUMNS = list(_WEATHER_TEXT)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
