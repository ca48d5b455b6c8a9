"""The consumer offsets log: one row per offset commit of a consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("commit_metadata", T.StringType()),
    T.StructField("commit_seq", T.LongType()),
])

OFFSETS_TABLE = "consumer_offsets"


def read_offsets_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSETS_SCHEMA).parquet(path)


def append_commits(commits: DataFrame, path: str) -> None:
    """Append commit rows (in the log's schema) to an offsets log folder."""
    commits.select(*[f.name for f in OFFSETS_SCHEMA.fields]).write.mode("append").parquet(path)
