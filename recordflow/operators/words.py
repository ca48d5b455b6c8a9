"""Word operators: split text into words keyed by length, route and merge them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import split_words, utf16_length

SHORT = "words-short"
LONG = "words-long"
DEFAULT_LONG_FROM = 10


def flat_map_words(df: DataFrame, column: str = "value") -> DataFrame:
    """One ``(key=length, value=word)`` record per word of each value.

    The old key and every other column are dropped; repeated words, case and
    punctuation are kept. Length is in UTF-16 code units.
    """
    words = df.select(F.explode(split_words(F.col(column))).alias("value"))
    return words.select(utf16_length(F.col("value")).alias("key"), "value")


def length_branch(key: Column, long_from: int = DEFAULT_LONG_FROM) -> Column:
    """Branch name of a word length; the first matching branch wins, no default branch."""
    return F.when(key < long_from, F.lit(SHORT)).when(key >= long_from, F.lit(LONG))


def route_by_length(df: DataFrame, long_from: int = DEFAULT_LONG_FROM) -> DataFrame:
    """Label each word record with its branch in a ``branch`` column.

    One labelled frame feeds every branch, so the source is read and split
    once however many branches are consumed.
    """
    return df.withColumn("branch", length_branch(F.col("key"), long_from))


def branches(labelled: DataFrame) -> dict[str, DataFrame]:
    """Named sub-streams of a labelled frame (``words-short``, ``words-long``)."""
    return {name: labelled.where(F.col("branch") == name).drop("branch") for name in (SHORT, LONG)}


def branch_by_length(df: DataFrame, long_from: int = DEFAULT_LONG_FROM) -> dict[str, DataFrame]:
    """Route word records to the named branches ``words-short`` and ``words-long``."""
    return branches(route_by_length(df, long_from))


def merge_streams(*streams: DataFrame) -> DataFrame:
    """Bag union of record streams: duplicates kept, no order between inputs."""
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    return merged
