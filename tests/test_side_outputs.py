"""Rows that jobs route aside, on made-up records with hand-written results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from recordflow.plans import archive, words
from tests.helpers import bag, topic


def test_rejected_integer_keys(spark, scratch):
    records = [(b"\0\0\0\x03", "abc"), (b"", "x"), (b"\0\0\x01", "y"), (None, "z"), (b"\0" * 8, None)]
    topic(spark, records).write.parquet(f"{scratch}/length_topic.parquet")
    assert bag(words.int_key_rejects(spark, scratch)) == bag([(0, 1, b""), (0, 2, b"\0\0\x01"), (0, 4, b"\0" * 8)])
    assert words.int_key_decode(spark, scratch).count() == 2


def test_archive_holds_each_produced_record_once(spark, scratch):
    rows = topic(spark, [("k", "v", 1), ("k", "v", 1), ("k", "", 1), ("k", None, 1), ("k", "v", 2)])
    logged = topic(spark, [("k", "v", 1), ("k", "v", 1)], "log").withColumn("timestampType", F.lit(1))
    for _ in range(2):
        archive.load_archive(rows.union(rows).union(logged), f"{scratch}/archive")
    found = archive.read_archive(spark, f"{scratch}/archive").select("topic", "offset", "sends")
    assert bag(found) == bag([("t", 0, 2), ("t", 2, 1), ("t", 3, 1), ("t", 4, 1), ("log", 0, 1), ("log", 1, 1)])


def test_an_archive_loaded_in_portions_equals_one_load(spark, scratch):
    draw = random.Random(4)
    records = [(draw.choice(["k", "", None]), draw.choice(["v", "w", None]), draw.randint(0, 3)) for _ in range(80)]
    rows = topic(spark, records).withColumn("timestampType", (F.col("offset") % 5 == 0).cast("int")).withColumn(
        "headers", F.expr("if(offset % 7 < 4, filter(array(named_struct('key', string(null), 'value', binary('h'))), h -> offset % 7 < 2), null)"))
    archive.load_archive(rows, f"{scratch}/whole")
    for portion in draw.sample(range(4), 4) + [2]:
        archive.load_archive(rows.where(F.col("offset") % 4 == portion), f"{scratch}/parts")
    whole = bag(archive.read_archive(spark, f"{scratch}/whole"))
    assert bag(archive.read_archive(spark, f"{scratch}/parts")) == whole and max(whole.values()) == 1
    assert sum(row[-1] for row in whole) == len(records) > len(whole)
