"""Exactly-once outputs for streaming jobs, and running a query to the end.

A job that delivers several outputs from one micro-batch (records, branches,
log lines) writes them from ``foreachBatch``. Spark re-runs a micro-batch after
a failure with the same input (its offsets are logged before it runs), so a
micro-batch may be attempted more than once. Each attempt writes its outputs
into folders of its own, ``<output>/<name>/batch_id=n/attempt=<id>``, and only
when all of them are written does it append one row to the commit log
``<output>/_committed``. Readers take, per stream and micro-batch, the last
committed attempt, so an output read back holds every micro-batch exactly
once. Nothing is ever overwritten or deleted: an unfinished attempt stays where
it is and is simply never read.

A long-running stream leaves many small files. ``merge_batches`` writes the rows
of many micro-batches into few files, and one row in ``<output>/_merged/<name>``
then puts the merged folder in the place of theirs. Readers that began before go
on with the old files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow.operators.sizing import broadcast_if_small

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_committed"
#: Merges have a log of their own for each output: Spark jobs that append to one folder at the same time disturb each other.
MERGES = "_merged"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
    T.StructField(ATTEMPT_COLUMN, T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])
# A merge holds the rows of the micro-batches from first_batch to batch_id.
_MERGE_SCHEMA = T.StructType(_COMMIT_SCHEMA.fields + [
    T.StructField("first_batch", T.LongType()),
    T.StructField("merged_rows", T.LongType()),
])


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder does not exist yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class BatchAttempt:
    """One attempt at writing the outputs of one micro-batch of one stream."""

    def __init__(self, spark: SparkSession, root: str, stream: str, batch_id: int):
        self.spark = spark
        self.root = root
        self.stream = stream
        self.batch_id = batch_id
        self.attempt = uuid.uuid4().hex

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{BATCH_COLUMN}={self.batch_id}/{ATTEMPT_COLUMN}={self.attempt}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
        """Write one output of this attempt into its own new folder.

        With ``partition_by`` the output holds one subfolder per value of that
        column (for example one per branch), each readable on its own.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if fmt == "text":
            writer.text(self.path(name))
        else:
            writer.format(fmt).save(self.path(name))

    def commit(self) -> None:
        """Record that every output of this attempt is complete."""
        row = [(self.stream, self.batch_id, self.attempt, None)]
        _append(self.spark.createDataFrame(row, _COMMIT_SCHEMA), f"{self.root}/{COMMITS}")

    def commit_merge(self, name: str, first_batch: int, rows: int) -> None:
        """Let this attempt stand for one output's micro-batches from ``first_batch`` to its own."""
        row = [(self.stream, self.batch_id, self.attempt, None, first_batch, rows)]
        _append(self.spark.createDataFrame(row, _MERGE_SCHEMA), f"{self.root}/{MERGES}/{name}")


def _append(row: DataFrame, path: str) -> None:
    row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def _log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return spark.createDataFrame([], schema)


def committed_attempts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The attempts and merges that count for one output; ``merged_rows`` is null for attempts.

    Of each (stream, micro-batch) that is the last attempt committed, unless a merge covers the
    micro-batch. A merge reaches up to the newest micro-batch of its time, so it counts unless a
    later one, which reaches at least as far, also starts no later.
    """
    batches = (_log(spark, f"{root}/{COMMITS}", _COMMIT_SCHEMA).groupBy("stream", BATCH_COLUMN)
               .agg(F.max_by(ATTEMPT_COLUMN, "committed_at").alias(ATTEMPT_COLUMN), F.max("committed_at").alias("committed_at"))
               .withColumns({"first_batch": F.col(BATCH_COLUMN), "merged_rows": F.lit(None).cast("long")}))
    newest_first = Window.partitionBy("stream").orderBy(
        F.desc(BATCH_COLUMN), F.col("merged_rows").isNull(), "first_batch", F.desc("committed_at"), ATTEMPT_COLUMN)
    covered_from = F.min("first_batch").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return (batches.unionByName(_log(spark, f"{root}/{MERGES}/{name}", _MERGE_SCHEMA))
            .withColumn("covered_from", covered_from)
            .where(F.col("covered_from").isNull() | (F.col("first_batch") < F.col("covered_from"))).drop("covered_from"))


def read_output(spark: SparkSession, root: str, name: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """All committed micro-batches of one output, without the folder columns.

    An output no micro-batch has committed yet reads as empty.
    """
    return _rows_of(spark, root, name, schema, fmt, committed_attempts(spark, root, name))


def _rows_of(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str, attempts: DataFrame) -> DataFrame:
    """The rows that the given attempts wrote to one output.

    Spark lists a folder's files when the frame is made. ``attempts`` is made first, so the files of
    every attempt in it are complete by then. It has one row per micro-batch, and is broadcast when
    a count proves it small.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType()),
                                         T.StructField(ATTEMPT_COLUMN, T.StringType())])
    try:
        df = spark.read.schema(full).format(fmt).load(f"{root}/{name}")
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return spark.createDataFrame([], schema)
    counted = broadcast_if_small(attempts.select(ATTEMPT_COLUMN))
    return df.join(counted, ATTEMPT_COLUMN, "left_semi").drop(BATCH_COLUMN, ATTEMPT_COLUMN)


def merge_batches(spark: SparkSession, root: str, stream: str, name: str, schema: T.StructType,
                  fmt: str = "parquet", partition_by: str | None = None) -> bool:
    """Write the small files of a stream's output again as few large ones; whether there were any.

    The stream and its readers may go on meanwhile, but only one merge of an output may run at a
    time. It takes the micro-batches since the last merge, and an earlier merge only once they have
    as many rows. So each row is rewritten about log(rows) times, and about log(rows) merged folders
    remain. A merge that is cut off has changed nothing for readers.
    """
    live = committed_attempts(spark, root, name).where(F.col("stream") == stream)
    new = live.where(F.col("merged_rows").isNull())
    first, last = new.agg(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
    if first is None:
        return False
    rows = _rows_of(spark, root, name, schema, fmt, new).count()
    for earlier in live.where(F.col("merged_rows").isNotNull()).orderBy(F.desc(BATCH_COLUMN)).collect():
        if earlier.merged_rows > rows:
            break
        first, rows = earlier.first_batch, rows + earlier.merged_rows
    together = _rows_of(spark, root, name, schema, fmt, live.where(F.col("first_batch") >= first))
    attempt = BatchAttempt(spark, root, stream, last)
    attempt.write(together.hint("rebalance"), name, fmt, partition_by)
    attempt.commit_merge(name, first, rows)
    return True


def read_part(spark: SparkSession, root: str, name: str, column: str, value: str,
              schema: T.StructType) -> DataFrame:
    """One subfolder of a partitioned output (``column=value``) over all committed micro-batches."""
    full = T.StructType(schema.fields + [T.StructField(column, T.StringType())])
    return read_output(spark, root, name, full).where(F.col(column) == value).drop(column)


def for_each_batch(root: str, stream: str, handler: Callable[[DataFrame, BatchAttempt], None],
                   cache: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: one attempt per call, committed after the handler.

    With ``cache`` the batch is kept while the handler writes several outputs
    from it, so the source is read once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        attempt = BatchAttempt(batch.sparkSession, root, stream, batch_id)
        if cache:
            batch.persist()
        try:
            handler(batch, attempt)
        finally:
            if cache:
                batch.unpersist()
        attempt.commit()
    return run


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query on its own checkpoint; by default it reads all input present, then stops."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def progress_report(query: StreamingQuery) -> dict:
    """Rows read, rows dropped as too late, and observed counts over the recent micro-batches."""
    report = {"batches": 0, "input_rows": 0, "rows_dropped_by_watermark": 0, "state_rows": 0,
              "observed": {}}
    for p in query.recentProgress:
        report["batches"] += 1
        report["input_rows"] += int(p.numInputRows)
        for op in p.stateOperators:
            report["rows_dropped_by_watermark"] += int(op.numRowsDroppedByWatermark)
            report["state_rows"] = int(op.numRowsTotal)
        for name, row in json.loads(p.json).get("observedMetrics", {}).items():
            totals = report["observed"].setdefault(name, {})
            for k, v in row.items():
                totals[k] = totals.get(k, 0) + int(v)
    return report


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Save a small JSON report (one row) in a new folder next to a job's outputs."""
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("errorifexists").text(path)
