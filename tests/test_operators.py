"""Operators and plans on small inputs built here, including golden cases of the relay, word and join jobs.

All keys, values and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from recordflow.operators.records import decode_records, map_values_suffix, rekey_by_prefix
from recordflow.operators.words import LONG, SHORT, merge_streams, branch_by_length
from recordflow.plans import relay as relay_plan
from recordflow.plans import words as words_plan
from tests.helpers import bag, topic

S = "test oawdq as qpfq faf awioa wafa wfawdawdqadf"


def test_relay_copies_record(spark):
    raw = topic(spark, [("test", "test")])
    out = relay_plan.copy_records(raw).select("key", "value").collect()
    assert [(bytes(r.key), bytes(r.value)) for r in out] == [(b"test", b"test")]


def test_split_and_branch(spark):
    words = words_plan.split_text(topic(spark, [("test", S)]))
    branches = branch_by_length(words)
    assert bag(branches[SHORT]) == bag([(4, "test"), (5, "oawdq"), (2, "as"), (4, "qpfq"),
                                        (3, "faf"), (5, "awioa"), (4, "wafa")])
    assert bag(branches[LONG]) == bag([(12, "wfawdawdqadf")])


def test_short_and_long_with_a(spark):
    words = words_plan.split_text(topic(spark, [("test", S)]))
    branches = branch_by_length(words)
    short_a = branches[SHORT].where(F.col("value").contains("a"))
    long_a = branches[LONG].where(F.col("value").contains("a"))
    assert bag(short_a) == bag([(5, "oawdq"), (2, "as"), (3, "faf"), (5, "awioa"), (4, "wafa")])
    assert bag(long_a) == bag([(12, "wfawdawdqadf")])
    assert bag(merge_streams(short_a, long_a)) == bag(words_plan.words_with_needle(words))


@pytest.mark.parametrize("value,expected", [
    (None, []), (" ", []), ("", [(0, "")]), (" a b", [(0, ""), (1, "a"), (1, "b")]),
    ("a a ", [(1, "a"), (1, "a")]), ("abcdefghi abcdefghij", [(9, "abcdefghi"), (10, "abcdefghij")]),
    ("aaaaaaaa\U0001F600", [(10, "aaaaaaaa\U0001F600")]),
])
def test_words_edge_cases(spark, value, expected):
    assert bag(words_plan.split_text(topic(spark, [("k", value)]))) == bag(expected)


def test_contains_lower_a_only(spark):
    words = words_plan.split_text(topic(spark, [("k", "Apple ä banana \U0001D51E")]))
    assert bag(words_plan.words_with_needle(words)) == bag([(6, "banana")])


def test_suffix_null_and_text(spark):
    raw = topic(spark, [("k", "x"), ("k", None), (None, "")])
    got = [bytes(r.value).decode() for r in relay_plan.copy_with_suffix(raw).collect()]
    assert sorted(got) == sorted(["x Modified", "null Modified", " Modified"])


def test_map_values_suffix_operator(spark):
    df = spark.createDataFrame([("k", "v"), ("k", None)], "key string, value string")
    assert bag(map_values_suffix(df)) == bag([("k", "v Modified"), ("k", "null Modified")])


def test_rekey_prefix(spark):
    df = spark.createDataFrame([("a:b:c",), ("k:",), (":x",)], "value string")
    got = bag(rekey_by_prefix(df.withColumn("key", F.lit(None).cast("string"))).select("key", "value"))
    assert got == bag([("a", "a:b:c"), ("k", "k:"), ("", ":x")])


def test_rekey_delimiters_only_fails(spark):
    df = spark.createDataFrame([("::",)], "value string")
    with pytest.raises(PySparkException):
        rekey_by_prefix(df).collect()


PEOPLE = [
    ('{"name":"A","x":1}', "kept", ("A", None, None, 0)),
    ('{"experience":"7"}', "kept", (None, None, None, 7)),
    ('{"experience":6.9}', "kept", (None, None, None, 6)),
    ('{"experience":-6.9}', "kept", (None, None, None, -6)),
    ('{"experience":1e2}', "kept", (None, None, None, 100)),
    ('{"experience":2147483647.99}', "kept", (None, None, None, 2147483647)),
    ('{"name":12,"company":true}', "kept", ("12", "true", None, 0)),
    ('{"name":"a","name":"b"}', "kept", ("b", None, None, 0)),
    ('{"Name":"x","tags":["t"],"o":{"p":1}}', "kept", (None, None, None, 0)),
    ('{"name":"\\u00e4"}', "kept", ("ä", None, None, 0)),
    ('{}', "kept", (None, None, None, 0)),
    ('{\n  "name": "pretty"\n}', "kept", ("pretty", None, None, 0)),
    ("null", "dropped", None),
    (" null ", "dropped", None),
    (None, "dropped", None),
    ('{"name":', "error", None),
    ("[1,2]", "error", None),
    ('[{"name":"a"}]', "error", None),
    ("10", "error", None),
    ("", "error", None),
    ("   ", "error", None),
    ('{"name":{"a":1}}', "error", None),
    ('{"position":[1]}', "error", None),
    ('{"experience":"abc"}', "error", None),
    ('{"experience":"7.5"}', "error", None),
    ('{"experience":true}', "error", None),
    ('{"experience":2147483648}', "error", None),
    ('{"experience":-2147483649}', "error", None),
]


def test_decode_records_operator(spark):
    raw = topic(spark, [(b"\xff", b"a\xffb")])
    row = decode_records(raw).first()
    assert (row.key, row.value) == ("�", "a�b")
