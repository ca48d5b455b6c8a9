"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six ASCII white-space characters; words are runs of anything else.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage.

    The folder is the session's ``spark.checkpoint.dir``. Only a local session without one
    gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith(("local[", "local")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text in order: runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_PATTERN, -1))
