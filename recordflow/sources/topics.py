"""Reading topics: raw key/value records with their coordinates.

A topic is read either from files holding the record as a consumer receives it
(the columns of Spark's Kafka source) or straight from Kafka. The schema is
fixed, never inferred, so a batch read and a streaming read of the same data
agree column for column.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Input of one streaming micro-batch, so that a long backlog is worked off in steps.
MAX_BATCH_BYTES = 256 << 30

# Records that are worth a file, and so a task, of their own in a replay.
ROWS_PER_FILE = 10_000

# Table names of the topic dumps a data folder holds: five text topics and one
# integer-keyed word topic.
TEXT_TOPIC_TABLES = ("relay_topic", "text_topic", "left_topic", "right_topic", "person_topic")
ALL_TOPIC_TABLES = TEXT_TOPIC_TABLES + ("length_topic",)


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump (file or folder of Parquet) as a batch DataFrame of raw records."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_topic(spark, table_path(folder, table))


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of topic dump files as a stream, oldest file first.

    Every file already in the folder is read (the earliest position), then each
    new file as it lands. ``file_glob`` picks the tables of one topic when the
    folder holds several, each a file or a folder of part files; it is an error
    if there is none yet. A micro-batch takes files up to ``MAX_BATCH_BYTES``, or
    ``max_files_per_trigger`` files; the rest follows in the next ones.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if file_glob:
        folder = f"{folder.rstrip('/')}/{file_glob.replace('.', '[.]')}"  # a pattern also where it names one file
        read_topic(spark, folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """A Kafka topic as a stream of raw records, from the earliest offset.

    Needs the spark-sql-kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def write_segments(raw: DataFrame, path: str, segments: int) -> int:
    """Lay a topic dump out as ``segments`` groups of files in read order, for replay as a stream.

    Segment ``k`` holds the ``k``-th slice of every partition's offset range. Returns the number of
    files of a segment, which grows with the topic until every core has one: a file stream that takes as many files per
    micro-batch reads one segment at a time, each partition in offset order, the way a consumer
    reads a topic. Segments are written one after another, so their file times follow the same
    order; the sliced table is cached (spilling to disk) so the source is read once for all.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    files = max(1, raw.rdd.getNumPartitions() // segments, min(cores, raw.count() // (segments * ROWS_PER_FILE)))
    bounds = raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    # One row per topic partition, so it is broadcast and the records stay where they are read.
    sliced = raw.join(F.broadcast(bounds), ["topic", "partition"]).withColumn(
        "_segment",
        F.floor((F.col("offset") - F.col("_first")) * F.lit(segments)
                / (F.col("_end") - F.col("_first"))).cast("int"),
    )
    sliced = sliced.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for k in range(segments):
            part = sliced.where(F.col("_segment") == k).select(*TOPIC_COLUMNS)
            part.repartition(files).write.mode("append").parquet(path)
    finally:
        sliced.unpersist()
    return files


def _with_span(raw: DataFrame, seconds: int) -> DataFrame:
    """Each record with ``_span``, the number of the stretch of ``seconds`` since 1970 in which it arrived.

    A record arrives at the largest timestamp in its partition up to its offset. So it belongs to the
    latest span that any record up to its offset is from, and the first offset of each span tells.
    """
    span = F.floor(F.unix_millis("timestamp") / (seconds * 1000))
    # One short list per topic partition, so it is broadcast and the records stay where they are read.
    starts = raw.groupBy("topic", "partition", span.alias("span")).agg(F.min("offset").alias("first")).groupBy(
        "topic", "partition").agg(F.collect_list(F.struct("span", "first")).alias("_starts"))
    begun = F.filter("_starts", lambda start: start["first"] <= F.col("offset"))
    return raw.join(F.broadcast(starts), ["topic", "partition"]).withColumn("_span", F.array_max(begun)["span"])


def write_arrivals(topics: dict[str, DataFrame], seconds: int) -> dict[str, int]:
    """Lay topic dumps out for a replay whose micro-batches take what arrived in one span of ``seconds`` each.

    ``topics`` holds the topic to write to each folder. Returns the number of files per span of each
    folder: streams that take as many files per micro-batch read the same span at the same time. So
    every folder has the same spans, and files without records stand in where a topic has too few.
    """
    arrived = {path: _with_span(raw, seconds).persist(StorageLevel.MEMORY_AND_DISK) for path, raw in topics.items()}
    try:
        rows = {path: {row["_span"]: row["count"] for row in records.groupBy("_span").count().collect()}
                for path, records in arrived.items()}
        files = {path: max(1, min(records.sparkSession.sparkContext.defaultParallelism,
                                  max(rows[path].values(), default=0) // ROWS_PER_FILE))
                 for path, records in arrived.items()}
        for span in sorted(set().union(*rows.values())) or [0]:
            for path, records in arrived.items():
                part = records.where(F.col("_span") == span).select(*TOPIC_COLUMNS)
                # Spark writes no file for a task without records, so few records go to one file.
                spread = files[path] if rows[path].get(span, 0) >= 1000 * files[path] else 1
                part.repartition(spread).write.mode("append").parquet(path)
                for _ in range(files[path] - spread):
                    part.limit(0).write.mode("append").parquet(path)
    finally:
        for records in arrived.values():
            records.unpersist()
    return files
