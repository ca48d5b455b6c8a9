"""Raw text topics as one decoded table, and the records whose bytes are not UTF-8."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import decode_utf8, is_valid_utf8
from recordflow.plans import duckdb_sql as sql
from recordflow.sources.topics import TEXT_TOPIC_TABLES, read_topic_table


def decode_text_topic(raw: DataFrame) -> DataFrame:
    """Keys and values as text, with the record's coordinates, time and headers."""
    return raw.select(
        "topic", "partition", "offset",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        "timestamp", "headers",
    )


def invalid_fields(raw: DataFrame) -> DataFrame:
    """One row per key or value whose bytes are not valid UTF-8, with the repaired text.

    Records whose key and value are both valid (nearly all) are dropped first;
    only the rest are unpivoted into one row per field with ``stack``.
    """
    def bad(c: str):
        return F.col(c).isNotNull() & ~is_valid_utf8(F.col(c))

    pairs = raw.where(bad("key") | bad("value")).select(
        "topic", "partition", "offset",
        F.expr("stack(2, 'key', key, 'value', value) AS (field, raw)"),
    )
    return pairs.where(F.col("raw").isNotNull() & ~is_valid_utf8(F.col("raw"))).select(
        "topic", "partition", "offset", "field", "raw",
        decode_utf8(F.col("raw")).alias("repaired"),
    )


def _text_topics(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_topic_table(spark, folder, t) for t in TEXT_TOPIC_TABLES]


def raw_text_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The five text topics in ``folder`` as one decoded table."""
    return reduce(DataFrame.unionByName, [decode_text_topic(t) for t in _text_topics(spark, folder)])


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [invalid_fields(t) for t in _text_topics(spark, folder)])


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append invalid-UTF-8 rows to a quarantine folder, one subfolder per topic."""
    bad.write.mode("append").partitionBy("topic").parquet(path)


RAW_TEXT_DECODE_SQL = "\nUNION ALL\n".join(
    f'SELECT topic, partition, "offset", {sql.decoded("key")} AS key, {sql.decoded("value")} AS value, '
    f"timestamp, headers FROM {t}"
    for t in TEXT_TOPIC_TABLES
)

INVALID_UTF8_RECORDS_SQL = "\nUNION ALL\n".join(
    f'SELECT topic, partition, "offset", \'{f}\' AS field, {f} AS raw, {sql.decoded(f)} AS repaired '
    f"FROM {t} WHERE {f} IS NOT NULL AND NOT {sql.is_valid(f)}"
    for t in TEXT_TOPIC_TABLES
    for f in ("key", "value")
)
