"""Small helpers shared by the tests: bags of rows and raw topic frames."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.topics import TOPIC_SCHEMA


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def topic(spark: SparkSession, records, topic_name: str = "t") -> DataFrame:
    """Raw topic rows from (key, value) byte/str pairs, optionally with a ms time offset.

    Each record is ``(key, value)`` or ``(key, value, ms)``; text is UTF-8 encoded.
    """
    def enc(x):
        return x.encode("utf-8") if isinstance(x, str) else x

    rows = []
    for i, rec in enumerate(records):
        key, value = rec[0], rec[1]
        ms = rec[2] if len(rec) > 2 else i
        rows.append((enc(key), enc(value), topic_name, 0, i, T0 + dt.timedelta(milliseconds=ms), 0, None))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
