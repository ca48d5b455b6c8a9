"""Command-line entry points: one per job.

Streaming jobs read a folder of topic dump files (or a Kafka topic), keep a
checkpoint of their read positions and state, and write exactly-once outputs;
by default they process everything present and stop, or keep running on a
processing-time trigger (``--trigger``). Batch jobs read the tables of a
folder and append their outputs.

    python -m recordflow relay --source DIR --glob 'relay_topic*.parquet' --output OUT --checkpoint CK
    python -m recordflow words --source DIR --output OUT --checkpoint CK --trigger '10 seconds'
    python -m recordflow validate-people --tables DIR --output OUT
"""

from __future__ import annotations

import argparse
import json
import sys

from recordflow.session import build_session


def _stream_source(spark, args, glob_default: str):
    from recordflow.sources.topics import read_kafka_stream, read_topic_stream

    if args.kafka_servers:
        return read_kafka_stream(spark, args.kafka_servers, args.topic, args.max_records)
    return read_topic_stream(spark, args.source, args.glob or glob_default, args.max_files)


def _trigger(args) -> dict:
    return {"processing_time": args.trigger} if args.trigger else {"available_now": True}


def _finish(query) -> None:
    from recordflow.streaming import outputs as out

    out.run_to_end(query)
    print(json.dumps(out.progress_report(query)))


def run_stream(args) -> None:
    from recordflow.streaming import jobs

    conf = {"spark.sql.shuffle.partitions": str(args.state_partitions)} if args.state_partitions else {}
    spark = build_session(f"recordflow-{args.job}", conf=conf)
    trig = _trigger(args)
    if args.job == "join":
        left = _stream_source(spark, _side(args, "left"), "left_topic*.parquet")
        right = _stream_source(spark, _side(args, "right"), "right_topic*.parquet")
        q = jobs.start_join(left, right, args.output, args.checkpoint, args.window_seconds,
                            args.late_delay_seconds, args.ingestion_time, tuple(args.hot_key or ()), **trig)
        _finish(q)
        return
    starters = {
        "relay": (jobs.start_relay, "relay_topic*.parquet"),
        "suffix": (jobs.start_suffix, "relay_topic*.parquet"),
        "words": (jobs.start_words, "text_topic*.parquet"),
        "word-counts": (jobs.start_word_counts, "text_topic*.parquet"),
        "person": (jobs.start_person, "person_topic*.parquet"),
    }
    start, glob_default = starters[args.job]
    extra = {"quarantine": True} if getattr(args, "quarantine", False) else {}
    _finish(start(_stream_source(spark, args, glob_default), args.output, args.checkpoint, **extra, **trig))


def _side(args, side: str):
    ns = argparse.Namespace(**vars(args))
    ns.glob = getattr(args, f"{side}_glob")
    ns.topic = getattr(args, f"{side}_topic")
    return ns


def run_batch(args) -> None:
    from recordflow.plans import archive, join, offsets, person, topics, words
    from recordflow.sources.sinks import write_lines, write_records
    from recordflow.sources.topics import read_topic_table
    from recordflow.streaming import jobs

    spark = build_session(f"recordflow-{args.job}")
    tables, output = args.tables, args.output.rstrip("/")
    if args.job == "validate-people":
        person.write_validated(read_topic_table(spark, tables, person.PERSON_TABLE),
                               f"{output}/people", f"{output}/quarantine")
    elif args.job == "export-people":
        write_records(person.person_json_export(spark, tables), f"{output}/people_json")
    elif args.job == "export-words":
        words.write_branch_topics(words.word_topic_export(spark, tables), f"{output}/word_topics")
        write_lines(words.word_log_lines(spark, tables), f"{output}/log_words")
    elif args.job == "decode-int-keys":
        records, rejected = words.decode_int_keyed(read_topic_table(spark, tables, words.LENGTH_TABLE))
        write_records(records, f"{output}/records")
        write_records(rejected, f"{output}/rejected")
    elif args.job == "decode-topics":
        write_records(topics.raw_text_decode(spark, tables), f"{output}/decoded")
        topics.write_quarantine(topics.invalid_utf8_records(spark, tables), f"{output}/invalid_utf8")
    elif args.job == "validate-join-input":
        for side, table in ((join.LEFT, join.LEFT_TABLE), (join.RIGHT, join.RIGHT_TABLE)):
            join.quarantine_unusable(read_topic_table(spark, tables, table), side, f"{output}/quarantine")
        write_records(join.join_input_validate(spark, tables), f"{output}/statuses")
    elif args.job == "commit-offsets":
        offsets.commit_after_run(spark, tables, f"{output}/consumer_offsets")
    elif args.job == "consumer-lag":
        write_records(offsets.consumer_lag(spark, tables, args.commits), f"{output}/consumer_lag")
    elif args.job == "resume":
        write_records(offsets.resume_from_committed_offsets(spark, tables, args.commits), f"{output}/to_process")
    elif args.job == "catch-up":
        offsets.catch_up(spark, tables, output)
    elif args.job == "print-join-input":
        write_lines(join.rekeyed_print_lines(spark, tables), f"{output}/printed")
    elif args.job == "current-people":
        person.write_current(spark, tables, output)
    elif args.job == "repair-join":
        jobs.repair_join(read_topic_table(spark, tables, join.LEFT_TABLE), read_topic_table(spark, tables, join.RIGHT_TABLE), output)
    elif args.job == "archive":
        for table in archive.ARCHIVED_TABLES:
            archive.load_archive(read_topic_table(spark, tables, table), f"{output}/archive")


STREAM_JOBS = ("relay", "suffix", "words", "word-counts", "person", "join")
BATCH_JOBS = ("validate-people", "export-people", "export-words", "decode-int-keys", "decode-topics",
              "validate-join-input", "commit-offsets", "consumer-lag", "resume",
              "catch-up", "print-join-input", "archive", "current-people", "repair-join")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="recordflow")
    sub = p.add_subparsers(dest="job", required=True)
    for job in STREAM_JOBS:
        s = sub.add_parser(job)
        s.add_argument("--source", help="folder of topic dump files")
        s.add_argument("--glob", help="file name pattern of the topic's files in the folder")
        s.add_argument("--kafka-servers", help="read from Kafka instead (bootstrap servers)")
        s.add_argument("--topic")
        s.add_argument("--max-files", type=int, help="files per micro-batch")
        s.add_argument("--max-records", type=int, help="Kafka offsets per micro-batch")
        s.add_argument("--output", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--trigger", help="processing-time trigger, e.g. '10 seconds'; default: run until idle")
        s.add_argument("--state-partitions", type=int,
                       help="shuffle and state partitions; fixed by the first run of a checkpoint")
        if job == "person":
            s.add_argument("--quarantine", action="store_true",
                           help="route undecodable payloads to a quarantine output instead of stopping")
        if job == "join":
            s.add_argument("--left-glob")
            s.add_argument("--right-glob")
            s.add_argument("--left-topic")
            s.add_argument("--right-topic")
            s.add_argument("--window-seconds", type=float, default=30)
            s.add_argument("--late-delay-seconds", type=float, default=60)
            s.add_argument("--ingestion-time", action="store_true")
            s.add_argument("--hot-key", action="append", help="join key to salt over several tasks; repeatable")
    for job in BATCH_JOBS:
        b = sub.add_parser(job)
        b.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        b.add_argument("--output", required=True)
        if job in ("consumer-lag", "resume"):
            b.add_argument("--commits", help="log of commits that earlier jobs appended (OUT/consumer_offsets)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.job in STREAM_JOBS:
        run_stream(args)
    else:
        run_batch(args)


if __name__ == "__main__":
    main(sys.argv[1:])
