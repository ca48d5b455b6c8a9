"""Word job: split text records into words, route them by length, keep words with ``a``.

The text topic is read and split once. Branches are a label column on the one
word frame rather than separate filtered copies, so consuming both branches
(or the merge of both) does not scan and split the source twice. Everything is
a narrow stage: splitting changes the key, but nothing downstream needs records
of one key together, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.intkey import be_bytes_to_int, int_to_be_bytes
from recordflow.functions.text import decode_utf8, encode_utf8, split_words, utf16_length
from recordflow.operators import logs
from recordflow.operators.records import filter_contains, filter_not_null
from recordflow.operators.words import (
    DEFAULT_LONG_FROM,
    LONG,
    SHORT,
    flat_map_words,
    length_branch,
    route_by_length,
)
from recordflow.plans import duckdb_sql as sql
from recordflow.sources.topics import read_topic_table

TEXT_TABLE = "text_topic"
LENGTH_TABLE = "length_topic"
NEEDLE = "a"


def text_values(raw: DataFrame) -> DataFrame:
    """Non-null values of a raw topic, decoded to text."""
    return filter_not_null(raw.select(decode_utf8(F.col("value")).alias("value")))


def split_text(raw: DataFrame) -> DataFrame:
    """All words of a raw text topic as ``(key=UTF-16 length, value=word)``."""
    return flat_map_words(text_values(raw))


def hourly_counts(raw: DataFrame) -> DataFrame:
    """How often each word occurs in each UTC hour of record time.

    Counts of parts of a topic add up to those of the whole (see ``summed_counts``).
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    words = raw.where(F.col("value").isNotNull()).select(
        hour.alias("hour"), F.explode(split_words(decode_utf8(F.col("value")))).alias("word"))
    return words.groupBy("hour", "word").agg(F.count("*").alias("occurrences"))


def summed_counts(parts: DataFrame) -> DataFrame:
    """``hour``, ``word``, ``length`` (UTF-16 code units) and ``occurrences`` over all parts."""
    return parts.groupBy("hour", "word").agg(F.sum("occurrences").alias("occurrences")).select(
        "hour", "word", utf16_length(F.col("word")).alias("length"), "occurrences")


def words_with_needle(words: DataFrame, long_from: int = DEFAULT_LONG_FROM) -> DataFrame:
    """The merge of both branches after each keeps the words containing ``a``."""
    labelled = route_by_length(words, long_from)
    return (
        filter_contains(labelled, NEEDLE)
        .where(F.col("branch").isin(SHORT, LONG))
        .select("key", "value")
    )


def branch_export(words: DataFrame, long_from: int = DEFAULT_LONG_FROM) -> DataFrame:
    """Words as integer-keyed topic records: 4-byte big-endian length, UTF-8 word, branch."""
    return words.select(
        int_to_be_bytes(F.col("key")).alias("key"),
        encode_utf8(F.col("value")).alias("value"),
        length_branch(F.col("key"), long_from).alias("branch"),
    )


def write_branch_topics(exported: DataFrame, path: str) -> None:
    """One folder per branch (``branch=words-short``, ``branch=words-long``) under ``path``."""
    exported.write.mode("append").partitionBy("branch").parquet(path)


def decode_int_keyed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An integer-keyed topic as typed records, plus the records whose key is not 4 bytes.

    Returns ``(records, rejected)``: records have ``partition, offset, key INT,
    value STRING``; rejected rows keep their raw bytes.
    """
    key_ok = F.col("key").isNull() | (F.octet_length("key") == 4)
    records = raw.where(key_ok).select(
        "partition", "offset",
        be_bytes_to_int(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )
    rejected = raw.where(~key_ok).select("topic", "partition", "offset", "key", "value")
    return records, rejected


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return split_text(read_topic_table(spark, folder, TEXT_TABLE))


def words_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every non-null text record, keyed by UTF-16 length."""
    return _words(spark, folder)


def words_short(spark: SparkSession, folder: str) -> DataFrame:
    return _words(spark, folder).where(F.col("key") < DEFAULT_LONG_FROM)


def words_long(spark: SparkSession, folder: str) -> DataFrame:
    return _words(spark, folder).where(F.col("key") >= DEFAULT_LONG_FROM)


def words_short_with_a(spark: SparkSession, folder: str) -> DataFrame:
    return filter_contains(words_short(spark, folder), NEEDLE)


def words_long_with_a(spark: SparkSession, folder: str) -> DataFrame:
    return filter_contains(words_long(spark, folder), NEEDLE)


def split_route_words(spark: SparkSession, folder: str) -> DataFrame:
    """Split, route by length, keep words with ``a`` in each branch, merge."""
    return words_with_needle(_words(spark, folder))


def word_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    w = _words(spark, folder)
    return w.select(logs.word_line(F.col("key"), F.col("value")).alias("line"))


def word_with_a_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    w = split_route_words(spark, folder)
    return w.select(logs.word_with_a_line(F.col("key"), F.col("value")).alias("line"))


def word_topic_export(spark: SparkSession, folder: str) -> DataFrame:
    return branch_export(_words(spark, folder))


def int_key_decode(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = decode_int_keyed(read_topic_table(spark, folder, LENGTH_TABLE))
    return records


def int_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the integer-keyed topic whose key is not 4 bytes long, with the raw key."""
    _, rejects = decode_int_keyed(read_topic_table(spark, folder, LENGTH_TABLE))
    return rejects.select("partition", "offset", "key")


_WORDS_SQL = f"""
SELECT {sql.utf16_length('word')} AS key, word AS value
FROM (SELECT unnest({sql.words('v')}) AS word
      FROM (SELECT {sql.decoded('value')} AS v FROM text_topic WHERE value IS NOT NULL))
"""

WORD_COUNTS_HOURLY_SQL = f"""
SELECT hour, word, {sql.utf16_length('word')} AS length, count(*) AS occurrences
FROM (SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600)::TIMESTAMP AS hour, unnest({sql.words('v')}) AS word
      FROM (SELECT timestamp, {sql.decoded('value')} AS v FROM text_topic WHERE value IS NOT NULL))
GROUP BY hour, word
"""
WORDS_ALL_SQL = _WORDS_SQL
WORDS_SHORT_SQL = f"SELECT * FROM ({_WORDS_SQL}) WHERE key < 10"
WORDS_LONG_SQL = f"SELECT * FROM ({_WORDS_SQL}) WHERE key >= 10"
WORDS_SHORT_WITH_A_SQL = f"SELECT * FROM ({_WORDS_SQL}) WHERE key < 10 AND contains(value, 'a')"
WORDS_LONG_WITH_A_SQL = f"SELECT * FROM ({_WORDS_SQL}) WHERE key >= 10 AND contains(value, 'a')"
SPLIT_ROUTE_WORDS_SQL = f"SELECT * FROM ({_WORDS_SQL}) WHERE contains(value, 'a')"
WORD_LOG_LINES_SQL = f"SELECT 'Key: ' || key || ', Value: ' || value AS line FROM ({_WORDS_SQL})"
WORD_WITH_A_LOG_LINES_SQL = (
    f"SELECT 'Key: ' || key || ', Values with A: ' || value AS line "
    f"FROM ({_WORDS_SQL}) WHERE contains(value, 'a')"
)
WORD_TOPIC_EXPORT_SQL = f"""
SELECT unhex(lpad(printf('%X', key), 8, '0')) AS key,
       encode(value) AS value,
       CASE WHEN key < 10 THEN 'words-short' ELSE 'words-long' END AS branch
FROM ({_WORDS_SQL})
"""
INT_KEY_DECODE_SQL = f"""
SELECT partition, "offset",
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS key,
       {sql.decoded('value')} AS value
FROM (SELECT *, CAST(('0x' || hex(key)) AS BIGINT) AS u FROM length_topic
      WHERE key IS NULL OR octet_length(key) = 4)
"""
