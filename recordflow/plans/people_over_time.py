"""People over time: the history of their states, and the erasure of those who were deleted.

Both read the two person feeds together. Records without a key and payloads that cannot be decoded
tell nothing about a person; a null payload, or the JSON literal null, deletes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import person_json as pj
from recordflow.functions.text import decode_utf8
from recordflow.plans.person import PARTNER_TABLE, PERSON_TABLE, decoded_people, split_decoded
from recordflow.session import run_folder
from recordflow.sources.topics import read_topic_table

FEEDS = (PERSON_TABLE, PARTNER_TABLE)


def known_states(decoded: DataFrame) -> DataFrame:
    """``key``, ``timestamp``, ``place`` and ``state`` (null: deleted) of every record that tells a state.

    Of two records of a key at the same time, the one with the larger place counts.
    """
    state = F.when(F.col("person.status") == pj.STATUS_KEPT, F.struct(*(F.col(f"person.{m}").alias(m) for m in pj.MEMBERS)))
    return decoded.where(F.col("key").isNotNull() & (F.col("person.status") != pj.STATUS_ERROR)).select(
        "key", "timestamp", F.struct("topic", "partition", "offset").alias("place"), state.alias("state"))


def spans(states: DataFrame) -> DataFrame:
    """The longest spans in which a person existed with the same members: one row each.

    A key may have very many states, so each hour of a key is ordered by itself, and only the ends of
    the hours are passed on along the key.
    """
    hour, along_key = ["key", "hour"], Window.partitionBy("key").orderBy("hour")
    inside = Window.partitionBy(*hour).orderBy("timestamp")
    held = F.struct("state")  # not null, also where the state is
    told = states.groupBy("key", "timestamp").agg(F.max_by(held, "place").alias("now")).select(
        "key", F.date_trunc("hour", "timestamp").alias("hour"), "timestamp", "now.state")
    hours = told.groupBy(*hour).agg(F.max_by(held, "timestamp").alias("last"))
    before = hours.select(*hour, F.lag("last").over(along_key).alias("before"))
    changes = told.join(before, hour).withColumn("previous", F.coalesce(F.lag(held).over(inside), "before")).where(
        ~F.col("state").eqNullSafe(F.col("previous.state"))).select(*hour, "timestamp", "state")
    firsts = changes.groupBy(*hour).agg(F.min("timestamp").alias("first"))
    after = firsts.select(*hour, F.lead("first").over(along_key).alias("after"))
    return changes.join(after, hour).withColumn("valid_to", F.coalesce(F.lead("timestamp").over(inside), "after")).where(
        "state is not null").select("key", "state.*", F.col("timestamp").alias("valid_from"), "valid_to")


def load_history(raw: DataFrame, path: str) -> None:
    """Add the states that ``raw`` tells to those stored at ``path``, and undecodable payloads to a quarantine.

    Records may come late, again, and in any portions: spans follow from all stored states.
    """
    decoded = decoded_people(raw)
    split_decoded(decoded)[2].write.mode("append").parquet(f"{path}/quarantine")
    known_states(decoded).write.mode("append").parquet(f"{path}/states")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spans(spark.read.parquet(f"{path}/states"))


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds into a new history, one after the other, and return its spans."""
    path = run_folder(spark, "person_history")
    for table in FEEDS:
        load_history(read_topic_table(spark, folder, table), path)
    return read_history(spark, path)


def erase_deleted(spark: SparkSession, folder: str, output: str) -> None:
    """Rewrite both person topics of ``folder`` under ``output`` without the payloads of deleted people.

    A person is deleted if the latest record that tells a state is a deletion. All their other records
    go, undecodable ones included; the deletions stay, so later readers see them. The quarantine is
    written anew from what is left.
    """
    raw = {table: read_topic_table(spark, folder, table) for table in FEEDS}
    both = raw[PERSON_TABLE].unionByName(raw[PARTNER_TABLE])
    latest = known_states(decoded_people(both)).groupBy("key").agg(
        F.max_by(F.col("state").isNull(), F.struct("timestamp", "place")).alias("is_deleted"))
    latest.where("is_deleted").select(F.col("key").alias("deleted")).write.parquet(f"{output}/deleted")
    deleted = spark.read.parquet(f"{output}/deleted")
    for table, records in raw.items():
        gone = (decode_utf8(F.col("key")) == F.col("deleted")) & ~pj.is_deletion(decode_utf8(F.col("value")))
        records.join(deleted, gone, "left_anti").write.parquet(f"{output}/{table}.parquet")
        split_decoded(decoded_people(read_topic_table(spark, output, table)))[2].write.mode("append").parquet(f"{output}/quarantine")


def erase_deleted_people(spark: SparkSession, folder: str) -> DataFrame:
    """Both person topics as they are after the erasure, in a new folder."""
    output = run_folder(spark, "erasure")
    erase_deleted(spark, folder, output)
    return read_topic_table(spark, output, PERSON_TABLE).unionByName(read_topic_table(spark, output, PARTNER_TABLE))
