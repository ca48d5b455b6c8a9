"""Consumer group positions over the topic tables.

Which records each group still has to read, what it commits once it has read
everything, and how far behind it is. Topic tables are scanned for their
coordinate columns only (``topic``, ``partition``, ``offset``), and the offsets
log is reduced to one row per (group, topic, partition) before anything meets
the records.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import offsets as ops
from recordflow.session import run_folder
from recordflow.streaming.outputs import nothing_there
from recordflow.sources.offsets import OFFSETS_TABLE, append_commits, read_offsets_log
from recordflow.sources.topics import ALL_TOPIC_TABLES, read_topic_table, table_path

KEY = ["group_id", "topic", "partition"]

def _log(spark: SparkSession, folder: str, commits: str | None = None) -> DataFrame:
    """The offsets log of ``folder``, with the commits that jobs have appended at ``commits``."""
    log = read_offsets_log(spark, table_path(folder, OFFSETS_TABLE))
    if commits:
        try:
            return log.unionByName(read_offsets_log(spark, commits))
        except AnalysisException as error:
            if not nothing_there(error):
                raise
    return log


def _topics(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_topic_table(spark, folder, t) for t in ALL_TOPIC_TABLES]


def _bounds(spark: SparkSession, folder: str) -> DataFrame:
    return ops.partition_bounds(ops.union_coordinates(_topics(spark, folder)))


def fixed_ranges(log: DataFrame, bounds: DataFrame, path: str) -> DataFrame:
    """What every group has to read now, written down at ``path``, so that it stays the same however
    many records arrive later."""
    ops.read_ranges(log, bounds).write.parquet(path)
    return log.sparkSession.read.parquet(path)


def pending_records(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """Per group, the topic records in its ranges."""
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]
    records = reduce(DataFrame.unionByName, [t.select(*columns) for t in _topics(spark, folder)])
    return ops.records_in_ranges(ranges, records).select("group_id", *columns)


def resume_from_committed_offsets(spark: SparkSession, folder: str, commits: str | None = None) -> DataFrame:
    """Per group, the topic records at or after its latest committed offset."""
    path = f"{run_folder(spark, 'resume')}/ranges"
    return pending_records(spark, folder, fixed_ranges(_log(spark, folder, commits), _bounds(spark, folder), path))


def committed_offsets_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """The offsets each group commits after reading every partition to its end."""
    return ops.commits_at_end(_log(spark, folder), _bounds(spark, folder))


def consumer_lag(spark: SparkSession, folder: str, commits: str | None = None) -> DataFrame:
    return ops.consumer_lag(_log(spark, folder, commits), _bounds(spark, folder))


def append_positions(positions: DataFrame, log: DataFrame, path: str, metadata: str | None = None) -> DataFrame:
    """Append (group, topic, partition, committed_offset) to the log at ``path``; return the new commits.

    They get sequence numbers above every one in ``log``, in a stable order.
    """
    top = log.agg(F.max("commit_seq")).first()[0] or 0
    append_commits(positions.select(
        "group_id", "topic", "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"),
        F.lit(metadata).cast("string").alias("commit_metadata"),
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("commit_seq"),
    ), path)
    return read_offsets_log(positions.sparkSession, path).where(F.col("commit_seq") > top)


def commit_after_run(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Append the end-of-run commits to the offsets log at ``log_path`` and return them."""
    return append_positions(committed_offsets_after_run(spark, folder), _log(spark, folder, log_path), log_path)


def commit_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Append the end-of-run commits to a new log and return the positions."""
    return commit_after_run(spark, folder, f"{run_folder(spark, 'commits')}/{OFFSETS_TABLE}").select(*KEY, "committed_offset")


def catch_up(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Deliver what every group has yet to read, then commit; one row for each partition it reads.

    What the run reads is fixed first, at ``output/ranges``: records that arrive later are neither
    delivered nor committed, and the next run delivers them. Records go to a new folder under
    ``output/delivered``, and commits to ``output/consumer_offsets``, which the next run reads too. A
    run that fails before its commit is delivered again by the next; commits name their run's folder
    in ``commit_metadata``, so a reader can tell them apart.
    """
    commits, run = f"{output}/{OFFSETS_TABLE}", f"run={uuid.uuid4().hex}"
    log = _log(spark, folder, commits)
    ranges = fixed_ranges(log, _bounds(spark, folder), f"{output}/ranges/{run}")
    pending_records(spark, folder, ranges).write.parquet(f"{output}/delivered/{run}")
    delivered = spark.read.parquet(f"{output}/delivered/{run}").groupBy(*KEY).agg(F.count("*").alias("records"))
    report = ranges.join(delivered, KEY, "left").select(
        *KEY, "from_offset", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("end_offset").alias("committed_offset"))
    report.write.parquet(f"{output}/reports/{run}")
    report = spark.read.parquet(f"{output}/reports/{run}")
    append_positions(report, log, commits, run)
    return report


def catch_up_and_commit(spark: SparkSession, folder: str) -> DataFrame:
    """One run of every consumer group from the positions in the offsets log of ``folder``."""
    return catch_up(spark, folder, run_folder(spark, "catch_up"))


_COORDS_SQL = "\nUNION ALL\n".join(
    f'SELECT topic, partition, "offset" FROM {t}' for t in ALL_TOPIC_TABLES
)
_BOUNDS_SQL = f"""
SELECT s.group_id, b.topic, b.partition, b.log_start, b.end_offset
FROM (SELECT topic, partition, min("offset") AS log_start, max("offset") + 1 AS end_offset
      FROM ({_COORDS_SQL}) GROUP BY topic, partition) b
JOIN (SELECT DISTINCT group_id, topic FROM consumer_offsets) s ON s.topic = b.topic
"""
_LATEST_SQL = """
SELECT group_id, topic, partition, arg_max_null(committed_offset, commit_seq) AS committed_offset
FROM consumer_offsets GROUP BY group_id, topic, partition
"""

COMMITTED_OFFSETS_AFTER_RUN_SQL = (
    f"SELECT group_id, topic, partition, end_offset AS committed_offset FROM ({_BOUNDS_SQL})"
)

CONSUMER_LAG_SQL = f"""
SELECT b.group_id, b.topic, b.partition, l.committed_offset, b.log_start, b.end_offset,
       greatest(b.end_offset - CASE WHEN l.committed_offset IS NULL THEN b.log_start
                                    ELSE greatest(l.committed_offset, b.log_start) END, 0) AS lag
FROM ({_BOUNDS_SQL}) b
LEFT JOIN ({_LATEST_SQL}) l USING (group_id, topic, partition)
"""

_RECORDS_SQL = "\nUNION ALL\n".join(
    f'SELECT topic, partition, "offset", key, value, timestamp FROM {t}' for t in ALL_TOPIC_TABLES
)
RESUME_FROM_COMMITTED_OFFSETS_SQL = f"""
SELECT s.group_id, r.topic, r.partition, r."offset", r.key, r.value, r.timestamp
FROM ({_RECORDS_SQL}) r
JOIN (SELECT DISTINCT group_id, topic FROM consumer_offsets) s ON s.topic = r.topic
LEFT JOIN ({_LATEST_SQL}) l ON l.group_id = s.group_id AND l.topic = r.topic AND l.partition = r.partition
WHERE l.committed_offset IS NULL OR r."offset" >= l.committed_offset
"""
CATCH_UP_SQL = f"""
WITH lag AS ({CONSUMER_LAG_SQL}), records AS ({_COORDS_SQL})
SELECT l.group_id, l.topic, l.partition, greatest(coalesce(l.committed_offset, l.log_start), l.log_start) AS from_offset,
       (SELECT count(*) FROM records r WHERE r.topic = l.topic AND r.partition = l.partition
        AND r."offset" >= coalesce(l.committed_offset, l.log_start)) AS records,
       l.end_offset AS committed_offset
FROM lag l
"""
