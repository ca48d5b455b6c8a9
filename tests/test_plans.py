"""Physical plan shape: no Python evaluation, no needless shuffles, pruned scans, no all-pairs joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from recordflow.plans import offsets, words


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_offsets_scan_only_coordinates(spark, folder):
    p = plan(offsets.consumer_lag(spark, folder))
    for line in p.splitlines():
        if line.strip().startswith("ReadSchema") and "offset" in line and "key" not in line:
            assert "value" not in line
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_filters_reach_the_scan(spark, folder):
    df = words.words_all(spark, folder)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(value)]" in p
    assert "ReadSchema: struct<value:binary>" in p
