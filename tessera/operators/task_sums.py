"""Sums of arrays of a fixed size over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_rows(df: DataFrame, shape: tuple[int, ...], part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part(batch)``, an array of ``shape``, over all Arrow batches of ``df``.

    Each task adds up its own batches; Spark adds up the tasks. Only the result reaches the driver.
    """
    size = int(np.prod(shape))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch)
        used = np.flatnonzero(total)
        yield pa.record_batch({"place": pa.array(used, pa.int32()), "value": pa.array(total.ravel()[used])})
    out = np.zeros(size)
    for place, value in df.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out.reshape(shape)
