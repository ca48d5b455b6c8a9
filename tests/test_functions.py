"""Column expressions against brute-force Python versions and hand-checked cases."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import intkey, text

WS = " \t\n\x0b\f\r"


def java_split(s: str) -> list[str]:
    """Java's s.split("\\s+"): trailing empty strings removed; no match at all gives [s]."""
    parts = re.split("[" + re.escape(WS) + "]+", s)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@pytest.mark.parametrize("value,expected", [
    ("", [""]),
    (" ", []),
    (" a b", ["", "a", "b"]),
    ("a b ", ["a", "b"]),
    ("a a ", ["a", "a"]),
    ("\u00a0a\u00a0", ["\u00a0a\u00a0"]),
    ("x\x0by\fz\r\n", ["x", "y", "z"]),
    ("\t\t", []),
])
def test_split_words_edge_cases(spark, value, expected):
    assert _eval(spark, [value], text.split_words) == [expected]
    assert java_split(value) == expected


alphabet = st.sampled_from(list(" \t\n\x0b\f\rab:Aä \U0001F600x"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=25))
def test_split_words_matches_java(spark, values):
    got = _eval(spark, values, text.split_words)
    assert got == [java_split(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=15), min_size=1, max_size=25))
def test_utf16_length(spark, values):
    assert _eval(spark, values, text.utf16_length) == [utf16_len(v) for v in values]


def test_utf16_length_beyond_bmp(spark):
    assert _eval(spark, ["aaaaaaaa\U0001F600", "abcdefghi", ""], text.utf16_length) == [10, 9, 0]


# Deliberately corrupted byte strings, made up for the test, plus valid ones.
INVALID = [b"a\xff\xfeb", b"\xed\xa0\x80", b"\xe2\x82", b"\xc0\xaf", b"\xe2\x82x",
           b"\xf0\x9f\x98", b"\x80\x80", b"\xf4\x90\x80\x80", b"\xe0\x80\xaf", b"a\xff", b"", None,
           "ok ä \U0001F600".encode()]


def test_decode_replaces_maximal_subparts(spark):
    df = spark.createDataFrame([(b,) for b in INVALID], "b binary")
    got = [r[0] for r in df.select(text.decode_utf8(F.col("b"))).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in INVALID]


def test_reencode_keeps_valid_bytes(spark):
    df = spark.createDataFrame([(b,) for b in INVALID], "b binary")
    got = [r[0] for r in df.select(text.reencode_utf8(F.col("b"))).collect()]
    for raw, out in zip(INVALID, got):
        if raw is None:
            assert out is None
        else:
            assert bytes(out) == raw.decode("utf-8", "replace").encode("utf-8")


@pytest.mark.parametrize("n", [0, 1, 12, -1, 2**31 - 1, -(2**31), 255, 256])
def test_int_key_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "k int")
    enc = df.select(intkey.int_to_be_bytes(F.col("k")).alias("b"))
    raw = bytes(enc.first()["b"])
    assert raw == n.to_bytes(4, "big", signed=True)
    assert enc.select(intkey.be_bytes_to_int(F.col("b"))).first()[0] == n


def test_int_key_wrong_length_is_null(spark):
    df = spark.createDataFrame([(b"\x00\x0c",), (b"\x00" * 8,), (None,)], "b binary")
    assert [r[0] for r in df.select(intkey.be_bytes_to_int(F.col("b"))).collect()] == [None, None, None]
