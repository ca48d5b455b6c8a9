"""Archive of all topics: every produced record once.

An export may hold a record twice, and a producer that gets no answer sends a record again, which
gives it a second offset. Both are recognised and folded into one row.

The archive is two tables that only grow. ``records`` has each produced record with its payload;
``offsets`` has every offset seen, with the identity of the record there. Loads compare identities,
never payloads, and only with what is held for the same span of time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.sizing import broadcast_if_small
from recordflow.plans.person import PARTNER_TABLE
from recordflow.session import run_folder
from recordflow.sources.topics import ALL_TOPIC_TABLES, TOPIC_SCHEMA, read_topic_table
from recordflow.streaming.outputs import nothing_there

ARCHIVED_TABLES = (*ALL_TOPIC_TABLES, PARTNER_TABLE)
COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "headers", "sends")
COORDINATES = ["topic", "partition", "offset"]
IDENTITY = ["identity_a", "identity_b"]


def with_identity(raw: DataFrame) -> DataFrame:
    """Add two 64-bit hashes of all that a producer sets, in which records sent again agree.

    Only a record that carries the producer's own time (``timestampType`` 0) can be told from a new
    one; for others the offset is part of the identity. Null differs from empty.
    """
    headers = F.transform("headers", lambda h: F.struct(h["key"].isNull(), h["key"], h["value"].isNull(), h["value"]))
    own = F.when(F.col("timestampType") != 0, F.col("offset"))
    parts = ["topic", "partition", "timestamp", "timestampType", F.coalesce(own, F.lit(-1)), F.col("key").isNull(), "key",
             F.col("value").isNull(), "value", F.coalesce(F.size("headers"), F.lit(-1)), headers]
    return raw.select("*", *(F.xxhash64(F.lit(i), *parts).alias(name) for i, name in enumerate(IDENTITY)))


def _held(spark: SparkSession, path: str, like: DataFrame, times: tuple) -> DataFrame:
    """The rows of an archive table within a span of time; none if there is no such table yet."""
    try:
        return spark.read.parquet(path).where(F.col("timestamp").between(*times)).select(*like.columns)
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return like.limit(0)


def load_archive(raw: DataFrame, path: str) -> None:
    """Add the records and offsets of ``raw`` that the archive at ``path`` does not hold yet.

    Loading in any portions and any order gives the same archive as one load, and loading records
    again adds nothing. Records are written before their offsets, so a load that was cut off is
    completed by the next.
    """
    spark = raw.sparkSession
    times = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    known = with_identity(raw)
    seen = known.select(*COORDINATES, "timestamp", *IDENTITY).distinct()
    places = seen.select(*COORDINATES)
    new = seen.join(_held(spark, f"{path}/offsets", places, times), COORDINATES, "left_anti")
    identities = seen.select(*IDENTITY)
    firsts = new.groupBy(*IDENTITY).agg(F.min(F.struct(*COORDINATES)).alias("at")).join(
        _held(spark, f"{path}/records", identities, times), IDENTITY, "left_anti").select("at.*")
    known.join(firsts, COORDINATES, "left_semi").dropDuplicates(COORDINATES).write.mode("append").parquet(f"{path}/records")
    new.write.mode("append").parquet(f"{path}/offsets")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every produced record, at the smallest of its offsets; ``sends`` counts them.

    Few records have several offsets, so only those are looked up, and payloads are not shuffled.
    """
    again = spark.read.parquet(f"{path}/offsets").groupBy(*IDENTITY).agg(
        F.min("offset").alias("smallest"), F.count("*").alias("times")).where("times > 1")
    return spark.read.parquet(f"{path}/records").join(broadcast_if_small(again), IDENTITY, "left").withColumns({
        "offset": F.coalesce("smallest", "offset"), "sends": F.coalesce("times", F.lit(1))}).select(*COLUMNS)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load all topics of ``folder`` into a new archive and return it."""
    path = run_folder(spark, "archive")
    topics = (read_topic_table(spark, folder, table) for table in ARCHIVED_TABLES)
    load_archive(reduce(DataFrame.unionByName, topics), path)
    return read_archive(spark, path)


_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(chr(34) + f.name + chr(34) for f in TOPIC_SCHEMA.fields)} FROM {t}" for t in ARCHIVED_TABLES)
TOPIC_ARCHIVE_SQL = f"""
SELECT topic, partition, min("offset") AS "offset", key, value, timestamp, headers, count(DISTINCT "offset") AS sends
FROM ({_ALL_SQL})
GROUP BY topic, partition, key, value, timestamp, headers, "timestampType",
         CASE WHEN "timestampType" <> 0 THEN "offset" END
"""
