"""Log lines that the jobs print for the records they handle.

Each line is built as a column, so logging is part of the same plan as the
job: a streaming job writes the lines of a micro-batch next to its output, and a
batch job can write them to a text folder. Null keys and values print as
``null``, as Java string concatenation shows them; nothing is trimmed or
escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import text_or_null


def _line(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else text_or_null(p) for p in parts])


def relay_line(key: Column, value: Column) -> Column:
    """``Key: <key> Value: <value>`` — the relay job's line per copied record."""
    return _line("Key: ", key, " Value: ", value)


def suffix_line(key: Column, value: Column) -> Column:
    """``key: <key> value: <value>`` — the suffix job's line, before the suffix is added."""
    return _line("key: ", key, " value: ", value)


def word_line(key: Column, value: Column) -> Column:
    """``Key: <length>, Value: <word>`` — one line per word split out."""
    return _line("Key: ", key.cast("string"), ", Value: ", value)


def word_with_a_line(key: Column, value: Column) -> Column:
    """``Key: <length>, Values with A: <word>`` — one line per merged word with ``a``."""
    return _line("Key: ", key.cast("string"), ", Values with A: ", value)


def print_line(label: str, key: Column, value: Column) -> Column:
    """``[<label>]: <key>, <value>`` — a labelled dump of a stream."""
    return _line("[" + label + "]: ", key, ", ", value)


def record_line(key: Column, shown_value: Column) -> Column:
    """``Key: <key> Value: <value as text>`` — the typed-record job's line."""
    return _line("Key: ", key, " Value: ", shown_value)
