"""Writing records, log lines and quarantined rows.

Batch writers append, so a job adds to its outputs rather than replacing them.
Streaming writers go through ``recordflow.streaming``, which keeps a checkpoint
per query and writes every output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_records(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Append records to a folder in a columnar format (the file form of a topic)."""
    df.write.mode(mode).format(fmt).save(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "append") -> None:
    """Append one text line per row, as a job's log would hold them."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append records (binary ``key``/``value``, optional ``headers``) to a Kafka topic.

    Needs the spark-sql-kafka connector on the classpath.
    """
    cols = [c for c in ("key", "value", "headers") if c in df.columns]
    (df.select(*cols).write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic)
       .save())
