"""Turns a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame; all
but the last return the columns of the documents table, so a stage can also run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved
from recordflow.llm.near_duplicates import near_duplicates
from recordflow.llm.packing import pack_documents
from recordflow.llm.quality import quality_ledger, rejected
from recordflow.llm.secret_scan import find_secrets, redacted
from recordflow.llm.text_codec import vocabulary_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules. Null texts, which have no words, do not."""
    return quality_ledger(docs).where(~rejected(F.col("failures"), "v1")).select("document.*")


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat an id and its text one stays. Rows with a null id are documents like any
    other, and texts without words are like none. Documents go by a hash of id and text here.
    """
    row = max(docs.columns, key=len) + "_"  # not the name of a column
    named = docs.withColumn(row, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    kept = near_duplicates(named, width=5, percent=80, id_column=row).where("kept").select(F.col("doc_id").alias(row))
    return named.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret in a text replaced by a mark.

    A column ``n_chars`` is set to the new length. Null texts stay null, and other columns as they are.
    """
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    clean = found.select("document", redacted(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(*(changed.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the packed sequences, with their token ids. Null texts are empty; repeats stay."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_different),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's documents are saved before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
