"""The command-line entry points, run in-process on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from recordflow.cli import main
from recordflow.plans import offsets, relay
from recordflow.streaming import outputs as out
from tests.helpers import bag


def test_batch_job_writes_its_output(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    main(["consumer-lag", "--tables", folder, "--output", scratch])
    written = spark.read.parquet(f"{scratch}/consumer_lag")
    assert bag(written) == bag(offsets.consumer_lag(spark, folder))


def test_a_stream_without_files_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        main(["relay", "--source", scratch, "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"])
