"""Laws the query results obey on the given tables, checked without any reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import decode_utf8, is_valid_utf8, utf16_length
from recordflow.plans import relay, topics, words
from recordflow.sources.topics import read_topic_table
from tests.helpers import bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_word_lengths_sum_to_text_length(spark, folder):
    """Sum of word keys = UTF-16 length of non-null values without their ASCII white space."""
    raw = read_topic_table(spark, folder, words.TEXT_TABLE)
    text = raw.select(decode_utf8(F.col("value")).alias("v")).where("v IS NOT NULL")
    expected = text.select(F.sum(utf16_length(F.regexp_replace("v", "[ \\t\\n\\x0B\\f\\r]", "")))).first()[0]
    got = words.words_all(spark, folder).select(F.sum("key")).first()[0]
    assert got == expected


def test_branches_partition_all_words(spark, folder):
    all_words = bag(words.words_all(spark, folder))
    short, long_ = bag(words.words_short(spark, folder)), bag(words.words_long(spark, folder))
    assert short + long_ == all_words
    assert all(k < 10 for k, _ in short) and all(k >= 10 for k, _ in long_)
    assert not (bag(words.words_short_with_a(spark, folder)) - short)
    assert not (bag(words.words_long_with_a(spark, folder)) - long_)


def test_relay_keeps_every_record(spark, folder):
    raw = read_topic_table(spark, folder, relay.RELAY_TABLE)
    copied = relay.relay_copy(spark, folder)
    assert copied.count() == raw.count()
    repaired = raw.select(
        decode_utf8(F.col("key")).cast("binary").alias("key"),
        decode_utf8(F.col("value")).cast("binary").alias("value"), "headers")
    assert bag(copied.select("key", "value", "headers")) == bag(repaired)
    assert copied.where(F.col("ts").isNull()).count() == 0


def test_suffix_values_end_with_suffix(spark, folder):
    out = relay.suffix_copy(spark, folder).select(F.col("value").cast("string").alias("v"))
    assert out.where(~F.col("v").endswith(" Modified")).count() == 0


def test_decoding_round_trips_valid_bytes(spark, folder):
    decoded = topics.raw_text_decode(spark, folder)
    raws = [read_topic_table(spark, folder, t) for t in ("relay_topic", "text_topic", "left_topic",
                                                         "right_topic", "person_topic")]
    n_rows = sum(r.count() for r in raws)
    assert decoded.count() == n_rows
    for raw in raws:
        valid = raw.where(F.col("value").isNotNull() & is_valid_utf8(F.col("value")))
        assert valid.where(decode_utf8(F.col("value")).cast("binary") != F.col("value")).count() == 0
