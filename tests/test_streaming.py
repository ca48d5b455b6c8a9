"""Streaming jobs: equal to batch across micro-batches and restarts; join lateness.

Input files are written here, one per micro-batch, from made-up records.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from recordflow.sources.topics import TOPIC_SCHEMA, read_topic_stream, write_arrivals, write_segments
from recordflow.streaming import outputs as out
from tests.helpers import bag, topic

TEXTS = [
    "alpha beta  gamma", "", " ", " lead space", "trail space ", "Apple ä banana",
    "abcdefghi abcdefghij", "aaaaaaaa\U0001F600 x", None, "one\ttwo\nthree\x0bfour\ffive\rsix",
    "a", "  ", "no break space", "repeat repeat repeat a a a",
]


def _source(spark, path):
    return read_topic_stream(spark, path, max_files_per_trigger=1)


def _restarting(start, stops=(0, 1)):
    for stop_at in stops:
        q = start()
        deadline = time.time() + 120
        while q.isActive and time.time() < deadline:
            p = q.lastProgress
            if p is not None and int(p.batchId) >= stop_at:
                break
            time.sleep(0.05)
        q.stop()
    return out.run_to_end(start())


def _write_step(spark, folder, side, records):
    rows = [(key, value, ms) for key, value, ms in records]
    topic(spark, rows, side).coalesce(1).write.mode("append").parquet(f"{folder}/{side}")


def _pair_times(pairs):
    return sorted(r.value for r in pairs.collect())


def test_spans_without_records_have_as_many_files(spark, scratch):
    n = 30_000
    ids = spark.range(0, n, 1, 1)
    raw = ids.select(
        F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds(F.when(F.col("id") < n - 1, 0).otherwise(3600)).alias("timestamp"),
        F.lit(0).alias("timestampType"), F.lit(None).cast(TOPIC_SCHEMA["headers"].dataType).alias("headers"))
    files = write_arrivals({f"{scratch}/in": raw}, 3600)[f"{scratch}/in"]
    assert files == 2
    batches = read_topic_stream(spark, f"{scratch}/in", max_files_per_trigger=files)
    query = out.run_to_end(batches.writeStream.format("noop").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    assert [int(p.numInputRows) for p in query.recentProgress if p.numInputRows] == [n - 1, 1]


def test_segments_keep_every_row_in_offset_order(spark, data_dir, scratch):
    from recordflow.sources.topics import read_topic, read_topic_table

    raw = read_topic_table(spark, os.path.join(data_dir, "odd"), "left_topic")
    write_segments(raw, f"{scratch}/seg", 5)
    segs = read_topic(spark, f"{scratch}/seg").withColumn("file", F.col("_metadata.file_path"))
    assert bag(segs.drop("file")) == bag(raw)
    # every file holds a contiguous slice of each partition's offsets, in file order
    files = sorted({r.file for r in segs.select("file").distinct().collect()},
                   key=lambda f: os.path.getmtime(f.replace("file:", "")))
    order = {f: i for i, f in enumerate(files)}
    per = segs.groupBy("partition", "file").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    by_partition = {}
    for r in per:
        by_partition.setdefault(r.partition, []).append((order[r.file], r.lo, r.hi))
    for spans in by_partition.values():
        spans.sort()
        assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_segments_of_a_large_topic_have_files_for_several_tasks(spark, scratch):
    n = 60_000
    raw = spark.range(0, n, 1, 1).select(
        F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_millis("id").alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast(TOPIC_SCHEMA["headers"].dataType).alias("headers"))
    assert write_segments(raw, f"{scratch}/seg", 2) == 3
    files = spark.read.parquet(f"{scratch}/seg").groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.min(F.col("offset") >= n // 2).alias("late"), F.max(F.col("offset") >= n // 2).alias("l"))
    assert sorted((r.n, r.late, r.l) for r in files.collect()) == [(10_000, False, False)] * 3 + [(10_000, True, True)] * 3
