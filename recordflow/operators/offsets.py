"""Consumer positions: latest commits, partition bounds, what is left to read.

All inputs stay distributed. The only small frames are per (group, topic,
partition) or per (topic, partition); they are broadcast when a row count
proves them small, and joined with a shuffle otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.sizing import broadcast_if_small

_PART = ["group_id", "topic", "partition"]
#: Pieces of a topic's partitions that a scan's filter tells apart.
PUSHED_PIECES = 32


def latest_commits(log: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): the one with the largest ``commit_seq``.

    ``committed_offset`` may be null (the position was deleted). Verbatim
    repeats of a commit share its ``commit_seq`` and agree, so any one is it.
    """
    return (
        log.groupBy(*_PART)
        .agg(F.max(F.struct("commit_seq", "committed_offset")).alias("last"))
        .select(*_PART, F.col("last.committed_offset").alias("committed_offset"))
    )


def subscriptions(log: DataFrame) -> DataFrame:
    """(group, topic) pairs: a group reads a topic when it committed anything for it."""
    return log.select("group_id", "topic").distinct()


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset present and the end (last offset + 1).

    Reads only the three coordinate columns; the aggregate is combined map-side,
    so only one row per partition and task crosses the shuffle.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def union_coordinates(topics: list[DataFrame]) -> DataFrame:
    """Topic, partition and offset of every record of several topic tables."""
    coords = [t.select("topic", "partition", "offset") for t in topics]
    out = coords[0]
    for c in coords[1:]:
        out = out.unionByName(c)
    return out


def group_partitions(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every (group, topic, partition) a group reads, with the partition's bounds."""
    return bounds.join(broadcast_if_small(subscriptions(log)), "topic")


def consumer_lag(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """How far each group's latest committed position lags behind each partition's end."""
    latest = broadcast_if_small(latest_commits(log))
    rows = group_partitions(log, bounds).join(latest, _PART, "left")
    position = F.when(
        F.col("committed_offset").isNull(), F.col("log_start")
    ).otherwise(F.greatest("committed_offset", "log_start"))
    lag = F.greatest(F.col("end_offset") - position, F.lit(0)).cast("bigint")
    return rows.select(*_PART, "committed_offset", "log_start", "end_offset", lag.alias("lag"))


def commits_at_end(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """The commit each group makes after reading every partition to its end."""
    return group_partitions(log, bounds).select(
        *_PART, F.col("end_offset").alias("committed_offset")
    )


def read_ranges(log: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the offsets still to read, ``from_offset`` up to before ``end_offset``.

    A partition without a commit, or whose latest commit is null, is read from the start.
    """
    start = F.greatest(F.coalesce("committed_offset", "log_start"), "log_start")
    return consumer_lag(log, bounds).select(*_PART, start.alias("from_offset"), "end_offset")


def may_be_pending(ranges: DataFrame, pieces: int = PUSHED_PIECES) -> Column:
    """A filter that every record in one of the ranges passes, fit for a Parquet scan.

    It names the smallest start and the largest end for neighbouring partitions of a topic, in at most
    ``pieces`` pieces, so the scan skips the row groups that hold only processed records.
    """
    ranges = ranges.where("from_offset < end_offset")
    width = (ranges.agg(F.max("partition")).first()[0] or 0) // pieces + 1
    rows = ranges.groupBy("topic", F.expr(f"partition div {width}")).agg(
        F.min("partition").alias("first"), F.max("partition").alias("last"),
        F.min("from_offset").alias("start"), F.max("end_offset").alias("end")).collect()
    topics = {}
    for r in rows:
        topics.setdefault(r.topic, []).append(
            F.col("partition").between(r.first, r.last) & (F.col("offset") >= r.start) & (F.col("offset") < r.end))
    return reduce(or_, ((F.col("topic") == name) & reduce(or_, parts) for name, parts in topics.items()), F.lit(False))


def records_in_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Per group, the records in its ranges. Each appears once for each group that has to read it."""
    # One row for each partition, with its groups' ranges, meets the records in a single join.
    groups = ranges.groupBy("topic", "partition").agg(
        F.collect_list(F.struct("group_id", "from_offset", "end_offset")).alias("groups"))
    pending = F.filter("groups", lambda g: (F.col("offset") >= g["from_offset"]) & (F.col("offset") < g["end_offset"]))
    return records.where(may_be_pending(ranges)).join(groups, ["topic", "partition"]).select(
        *records.columns, F.explode(pending).alias("reader")).select("reader.group_id", *records.columns)
