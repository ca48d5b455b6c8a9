"""Relay jobs: copy a topic record for record, plain or with a suffix on the value.

Both are single narrow stages: no shuffle, every column computed inside one
whole-stage-codegen span, so they scale with the number of input files or
topic partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import logs
from recordflow.operators.records import DEFAULT_SUFFIX, map_values_suffix
from recordflow.functions.text import decode_utf8, encode_utf8
from recordflow.plans import duckdb_sql as sql
from recordflow.sources.topics import read_topic_table

RELAY_TABLE = "relay_topic"


def copy_records(raw: DataFrame) -> DataFrame:
    """Relay: key and value re-encoded as UTF-8, headers kept, ``ts`` the read time."""
    return raw.select(
        encode_utf8(decode_utf8(F.col("key"))).alias("key"),
        encode_utf8(decode_utf8(F.col("value"))).alias("value"),
        "headers",
        F.current_timestamp().alias("ts"),
    )


def copy_with_suffix(raw: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Suffix copy: the value gets ``suffix`` appended; ``ts`` is the record's own time."""
    text = raw.select(
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        "headers",
        F.col("timestamp").alias("ts"),
    )
    changed = map_values_suffix(text, suffix)
    return changed.select(
        encode_utf8(F.col("key")).alias("key"),
        encode_utf8(F.col("value")).alias("value"),
        "headers",
        "ts",
    )


def relay_lines(raw: DataFrame) -> DataFrame:
    """The relay's log line for every record it copies."""
    return raw.select(
        "partition", "offset",
        logs.relay_line(decode_utf8(F.col("key")), decode_utf8(F.col("value"))).alias("line"),
    )


def suffix_lines(raw: DataFrame) -> DataFrame:
    """The suffix job's log line for every record, showing the value before the change."""
    return raw.select(
        "partition", "offset",
        logs.suffix_line(decode_utf8(F.col("key")), decode_utf8(F.col("value"))).alias("line"),
    )


def relay_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Relay every record of the relay topic in ``folder``."""
    return copy_records(read_topic_table(spark, folder, RELAY_TABLE))


def suffix_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every relay topic record with `` Modified`` appended to its value."""
    return copy_with_suffix(read_topic_table(spark, folder, RELAY_TABLE))


def relay_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return relay_lines(read_topic_table(spark, folder, RELAY_TABLE))


def suffix_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return suffix_lines(read_topic_table(spark, folder, RELAY_TABLE))


SUFFIX_COPY_SQL = f"""
SELECT encode({sql.decoded('key')}) AS key,
       encode({sql.null_text(sql.decoded('value'))} || ' Modified') AS value,
       headers,
       timestamp AS ts
FROM relay_topic
"""

RELAY_LOG_LINES_SQL = f"""
SELECT partition, "offset",
       'Key: ' || {sql.null_text(sql.decoded('key'))} || ' Value: ' || {sql.null_text(sql.decoded('value'))} AS line
FROM relay_topic
"""

SUFFIX_LOG_LINES_SQL = f"""
SELECT partition, "offset",
       'key: ' || {sql.null_text(sql.decoded('key'))} || ' value: ' || {sql.null_text(sql.decoded('value'))} AS line
FROM relay_topic
"""
