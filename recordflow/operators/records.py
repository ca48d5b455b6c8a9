"""Stateless operators over the record frame.

The record frame is a DataFrame with at least ``key`` and ``value`` columns (and
``ts`` once a time is chosen); other columns pass through untouched. Each
operator is a ``DataFrame -> DataFrame`` function built from column expressions,
so it serves a batch job and a streaming query alike and composes with
``DataFrame.transform``. Predicates and mappers are ``Column`` expressions, so
Catalyst sees through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import decode_utf8, encode_utf8, text_or_null

DEFAULT_SUFFIX = " Modified"
DEFAULT_DELIMITER = ":"


def decode_records(df: DataFrame, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Raw byte columns to text (UTF-8 with U+FFFD for invalid bytes)."""
    return df.withColumns({c: decode_utf8(F.col(c)) for c in columns})


def encode_records(df: DataFrame, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Text columns back to UTF-8 bytes, for writing to a topic."""
    return df.withColumns({c: encode_utf8(F.col(c)) for c in columns})


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which the predicate is true (null counts as false)."""
    return df.where(predicate)


def filter_not_null(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop records whose value is null; null keys and empty values stay."""
    return df.where(F.col(column).isNotNull())


def filter_delimited(df: DataFrame, delimiter: str = DEFAULT_DELIMITER, column: str = "value") -> DataFrame:
    """Keep records whose value is non-null and contains the delimiter."""
    return df.where(F.col(column).contains(delimiter))


def filter_contains(df: DataFrame, needle: str = "a", column: str = "value") -> DataFrame:
    """Keep records whose value contains ``needle`` (exact, case-sensitive)."""
    return df.where(F.col(column).contains(needle))


def map_values(df: DataFrame, mapper: Column) -> DataFrame:
    """Replace the value by an expression; the key is unchanged."""
    return df.withColumn("value", mapper)


def map_values_suffix(df: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Append a suffix to the value as Java string concatenation does (null reads ``null``)."""
    return map_values(df, F.concat(text_or_null(F.col("value")), F.lit(suffix)))


def prefix_key(value: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """The text before the first delimiter, untrimmed; fails on a value of delimiters only.

    Java's ``value.split(":")[0]`` throws for such a value, as it splits into
    no parts at all; this keeps that failure rather than returning "".
    """
    only_delimiters = value.rlike("^(\\Q" + delimiter + "\\E)+\\z")
    return F.when(
        only_delimiters,
        F.raise_error(F.concat(F.lit("value made of delimiters only cannot be re-keyed: "), value)),
    ).otherwise(F.substring_index(value, delimiter, 1))


def rekey_by_prefix(df: DataFrame, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """New key: the value's text before the first delimiter; the value stays whole.

    The failure on a value of delimiters only is a filter, so it holds whatever columns are read.
    """
    return df.where(prefix_key(F.col("value"), delimiter).isNotNull() | F.col("value").isNull()).withColumn("key", prefix_key(F.col("value"), delimiter))


def time_record(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Use the record's own time, kept to the millisecond, as ``ts``."""
    return df.withColumn("ts", F.date_trunc("millisecond", F.col(column)))


def time_ingestion(df: DataFrame) -> DataFrame:
    """Stamp each record with the time the job read it, as ``ts``.

    In a streaming query this is the start time of the record's micro-batch.
    """
    return df.withColumn("ts", F.current_timestamp())
