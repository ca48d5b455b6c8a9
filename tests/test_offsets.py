"""Consumer positions on a made-up offsets log and topics, against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from recordflow.operators import offsets as ops
from recordflow.operators.sizing import broadcast_if_small
from recordflow.sources.offsets import OFFSETS_SCHEMA
from recordflow.sources.topics import TOPIC_SCHEMA
from tests.helpers import bag

T0 = dt.datetime(2026, 5, 4)


def _fixture(spark, seed=3):
    rng = random.Random(seed)
    records = []
    for topic, parts in (("t.in", 3), ("u.in", 2)):
        for p in range(parts):
            start = rng.choice([0, 1000, 50])
            offs = sorted(rng.sample(range(start, start + 40), 25))  # gaps in offsets
            for o in offs:
                records.append((b"k", b"v", topic, p, o, T0, 0, None))
            records.append(records[-1])  # a verbatim copy
    commits = [
        ("g1", "t.in", 0, 1010, 1), ("g1", "t.in", 0, 1020, 5), ("g1", "t.in", 0, 1020, 5),
        ("g1", "t.in", 1, 30, 2), ("g1", "t.in", 1, None, 7),
        ("g2", "t.in", 0, 5, 3),  # below the first offset present
        ("g2", "t.in", 2, 10**9, 4),  # beyond the end
        ("g3", "u.in", 1, None, 6),
    ]
    log = [(g, t, p, o, T0 + dt.timedelta(seconds=s), None, s) for g, t, p, o, s in commits]
    return (spark.createDataFrame(records, TOPIC_SCHEMA), spark.createDataFrame(log, OFFSETS_SCHEMA),
            records, commits)


def _expected(records, commits):
    subs = {(g, t) for g, t, *_ in commits}
    latest = {}
    for g, t, p, o, s in commits:
        if (g, t, p) not in latest or s > latest[(g, t, p)][1]:
            latest[(g, t, p)] = (o, s)
    bounds = {}
    for _, _, t, p, o, *_ in records:
        lo, hi = bounds.get((t, p), (o, o))
        bounds[(t, p)] = (min(lo, o), max(hi, o))
    lag, after = [], []
    for g, t in subs:
        for (bt, p), (lo, hi) in bounds.items():
            if bt != t:
                continue
            c = latest.get((g, t, p), (None, 0))[0]
            pos = lo if c is None else max(c, lo)
            lag.append((g, t, p, c, lo, hi + 1, max(hi + 1 - pos, 0)))
            after.append((g, t, p, hi + 1))
    resume = []
    for g, t in subs:
        for _, _, rt, p, o, *_ in records:
            c = latest.get((g, t, p), (None, 0))[0]
            if rt == t and (c is None or o >= c):
                resume.append((g, rt, p, o))
    return lag, after, resume


def test_consumer_positions_match_brute_force(spark):
    topic_df, log_df, records, commits = _fixture(spark)
    lag, after, resume = _expected(records, commits)
    bounds = ops.partition_bounds(ops.union_coordinates([topic_df]))
    assert bag(ops.consumer_lag(log_df, bounds)) == bag(lag)
    assert bag(ops.commits_at_end(log_df, bounds)) == bag(after)
    ranges = ops.read_ranges(log_df, bounds)
    got = ops.records_in_ranges(ranges, topic_df).select("group_id", "topic", "partition", "offset")
    assert bag(got) == bag(resume)


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, max_rows=10) is not small
    assert broadcast_if_small(small, max_rows=9) is small


def test_commit_after_run_appends_to_the_log(spark, data_dir, scratch):
    import os

    from pyspark.sql import functions as F

    from recordflow.plans import offsets as plan
    from recordflow.sources.offsets import read_offsets_log

    folder = os.path.join(data_dir, "sf0.001")
    log_path = f"{scratch}/consumer_offsets"
    first = plan.commit_after_run(spark, folder, log_path)
    plan.commit_after_run(spark, folder, log_path)
    written = read_offsets_log(spark, log_path)
    expected = plan.committed_offsets_after_run(spark, folder)
    assert written.count() == 2 * expected.count()
    assert written.select("commit_seq").distinct().count() == written.count()
    source_top = read_offsets_log(spark, f"{folder}/consumer_offsets.parquet").agg(F.max("commit_seq")).first()[0]
    assert written.agg(F.min("commit_seq")).first()[0] > source_top
    assert bag(first.select("group_id", "topic", "partition", "committed_offset")) == bag(expected)


def test_a_second_catch_up_has_nothing_to_read(spark, data_dir, scratch):
    from recordflow.plans import offsets as plan

    folder = f"{data_dir}/sf0.001"
    first = plan.catch_up(spark, folder, scratch).collect()
    second = plan.catch_up(spark, folder, scratch).collect()
    assert sum(r.records for r in first) > 0 and {r.records for r in second} == {0}
    assert bag([(r.group_id, r.topic, r.partition, r.committed_offset) for r in first]) == bag(
        [(r.group_id, r.topic, r.partition, r.committed_offset) for r in second])
    commits = f"{scratch}/consumer_offsets"
    assert plan.resume_from_committed_offsets(spark, folder, commits).count() == 0
    assert {r.lag for r in plan.consumer_lag(spark, folder, commits).collect()} == {0}


def _topics_in_parts(spark, data_dir, scratch, table="text_topic"):
    """The smallest tables, with one topic as a folder that takes further part files."""
    from recordflow.sources.topics import ALL_TOPIC_TABLES, read_topic_table

    folder = f"{scratch}/tables"
    for name in (*ALL_TOPIC_TABLES, "consumer_offsets"):
        source = f"{data_dir}/sf0.001/{name}.parquet"
        (read_topic_table(spark, f"{data_dir}/sf0.001", name) if name == table else spark.read.parquet(source)
         ).write.parquet(f"{folder}/{name}.parquet")
    return folder, f"{folder}/{table}.parquet"


def test_a_record_that_arrives_during_a_run_is_delivered_by_the_next(spark, data_dir, scratch, monkeypatch):
    from recordflow.plans import offsets as plan
    from recordflow.sources.topics import read_topic

    folder, topic = _topics_in_parts(spark, data_dir, scratch)
    last = max(read_topic(spark, topic).collect(), key=lambda r: (r.partition, r.offset))
    late = spark.createDataFrame([(b"late", b"made up", *last[2:4], last.offset + 3, *last[5:])], TOPIC_SCHEMA)
    commit = plan.append_positions

    def commit_after_an_arrival(*args):
        late.write.mode("append").parquet(topic)
        return commit(*args)

    monkeypatch.setattr(plan, "append_positions", commit_after_an_arrival)
    first = plan.catch_up(spark, folder, f"{scratch}/out").collect()
    monkeypatch.setattr(plan, "append_positions", commit)
    second = [r for r in plan.catch_up(spark, folder, f"{scratch}/out").collect() if r.records]
    readers = {r.group_id for r in first if r.topic == last.topic}
    assert readers and {(r.group_id, r.topic, r.partition, r.records, r.committed_offset) for r in second} == {
        (g, last.topic, last.partition, 1, last.offset + 4) for g in readers}
    values = spark.read.parquet(f"{scratch}/out/delivered").where("key = X'6C617465'").select("group_id").collect()
    assert sorted(r.group_id for r in values) == sorted(readers)


def test_a_scan_skips_files_with_processed_records_only(spark, scratch):
    rows = [(b"k", b"v", "t", p, 1000 * p + o, T0, 0, None) for p in range(3) for o in range(100)]
    for start in range(0, 100, 10):
        part = [r for r in rows if start <= r[4] % 1000 < start + 10]
        for p in range(3):
            spark.createDataFrame([r for r in part if r[3] == p], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(scratch)
    records = spark.read.schema(TOPIC_SCHEMA).parquet(scratch)
    ranges = spark.createDataFrame([("g", "t", 0, 95, 100), ("h", "t", 0, 70, 100), ("g", "t", 1, 1100, 1100), ("g", "t", 2, 2085, 2100)],
                                   "group_id string, topic string, partition int, from_offset long, end_offset long")
    read = records.where(ops.may_be_pending(ranges))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert read.count() == 45
        plan = read.groupBy().count()
        plan.collect()
        scan = plan._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == 50  # five files of thirty
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert ops.records_in_ranges(ranges, records).count() == 5 + 30 + 15
    assert read.sparkSession.range(1).where(ops.may_be_pending(ranges.where("topic = 'none'"))).count() == 0
