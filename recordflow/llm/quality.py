"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit for
each failed rule, so that a policy (a named set of rules) is a bit mask that can be applied, or
compared with another, without reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import WHITE_SPACE, read_table, words

#: Rule name to the condition on the measurements under which a document fails it. A rule's bit
#: is its position; append new rules at the end, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length", "duplicate_lines", "few_letters"),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejected(failures: Column, policy: str) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per document: the ``MEASUREMENTS`` (long), and ``document``, a struct of all its columns.

    A null text counts as empty, whose measurements are all 0. Repeated rows stay repeated.

    A repeated word lies in a window of three words that occurs twice or more in the text. The
    windows are compared by 64-bit hashes; only texts that have a repeated hash are sorted.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document")).select(
        "document", F.col("document").getField(text_column).alias("_text")).select(
        "document", "_text", words(text).alias("_words"), lines.alias("_lines"))
    windows = split.select(
        "document",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))).cast("long").alias("n_letters"),
        F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(F.slice(F.transform(
            "_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
            F.lit(1), F.size("_words") - 2)).alias("_windows"),
    )
    kept = ["document", *(m for m in MEASUREMENTS if m != "n_repeat_words")]
    ordered = windows.select(*kept, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))).alias("_ordered"))
    repeated = F.filter("_ordered", lambda x, j: (x["w"] == F.get("_ordered", j - 1)["w"])
                        | (x["w"] == F.get("_ordered", j + 1)["w"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    measured = ordered.select(*kept, F.when(F.col("_ordered").isNull(), 0).otherwise(F.size(covered))
                              .cast("long").alias("n_repeat_words"))
    # A filter on the measurements stops at this one-row inline; it would else repeat all of the work above.
    return measured.select("document", F.inline(F.array(F.struct(*MEASUREMENTS))))


def quality_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``measure`` plus ``failures`` (long): a bit for each rule that the document fails."""
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, text_column).withColumn("failures", failures)


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: how many documents it fails, and how many it alone rejects.

    The ledger is first counted by its failure bits, so what follows handles at most one row for
    each combination of rules. Columns: ``rule``, ``failed``, ``only_by_this``.
    """
    names, mask = list(RULES), F.lit(policy_mask(policy)).cast("long")
    counts = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]))
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_by_this")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every document, with its verdict under the base rules and under policy v1."""
    base = rejected(F.col("failures"), "base")
    return quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~rejected(F.col("failures"), "v1")).alias("kept"),
        "failures", "n_lines", "n_letters")
