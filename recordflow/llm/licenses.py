"""Licences in documents, found by comparing passages with licence templates.

Passages and templates are normalised to lower-case words and compared by the Dice coefficient of
their sets of word pairs. A coefficient of t needs set sizes within a factor of t / (2 - t), so a
passage meets only templates of about its own size. It also needs that share of the template's
pairs in the passage.

Notices are compared with sentences, lines and paragraphs. Texts of several paragraphs are looked
for anywhere in a document: where it holds enough of a text's pairs, windows of the text's length
slide over it. A document without any of ``MARKS``, strings of which every notice and every licence
text has some, is passed over.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table
from recordflow.llm.license_templates import NOTICES, TEXTS

LEAST_DICE = 0.9
MARKS = ("licens", "cc", "software", "permission", "copyright", "warrant", "notice", "liab", "gnu", "merchantab", "damages", "implied", "reserved")
#: Windows move by this share of their length, so one lies within half of it of any text.
WINDOW_STEP = 0.04


def normalised(text: Column) -> Column:
    """Lower-case words between single spaces; line ends and sentence ends become line feeds."""
    lines = F.regexp_replace(F.lower(text), r"(?<=[.!?;:])[ \t]+", "\n")
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")


def words_of(passage: Column) -> Column:
    return F.split(F.trim(passage), r"[ \n]+", -1)


def pairs_in_order(words: Column) -> Column:
    """The hash of each pair of neighbouring words."""
    return F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.when(
        b.isNotNull(), F.xxhash64(a, b))))


def word_pairs(passage: Column) -> Column:
    """The set of hashed pairs of neighbouring words of a normalised passage."""
    return F.array_distinct(pairs_in_order(words_of(passage)))


def dice(a: Column, b: Column) -> Column:
    """The Dice coefficient of two arrays without repeats."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def passages(text: Column) -> Column:
    """Sentences and lines, paragraphs, and the whole of a normalised text, each once."""
    return F.array_distinct(F.transform(F.concat(
        F.split(text, "\n", -1), F.split(text, r"\n[ \n]*\n", -1), F.array(text)), lambda p: F.trim(p)))


def templates_by_size(spark: SparkSession) -> DataFrame:
    """Each notice once for every size of a passage that can reach ``LEAST_DICE`` with it."""
    table = spark.createDataFrame([(name, text) for name, text in NOTICES], "license string, template string")
    sized = table.select("license", word_pairs(normalised(F.col("template"))).alias("template_pairs"))
    ratio = LEAST_DICE / (2 - LEAST_DICE)
    n = F.size("template_pairs")
    return sized.select("license", "template_pairs", F.explode(F.sequence(
        F.ceil(n * ratio - 1e-9).cast("int"), F.floor(n / ratio + 1e-9).cast("int"))).alias("n_pairs"))


def license_texts(spark: SparkSession) -> Column:
    """The texts as a constant array of (license, width, pairs): pairs of words, and those without repeats."""
    table = spark.createDataFrame(list(TEXTS), "license string, template string")
    ordered = table.select("license", pairs_in_order(words_of(normalised(F.col("template")))).alias("pairs"))
    rows = ordered.select("license", F.size("pairs").alias("width"), F.array_join(F.array_distinct("pairs"), ",").alias("pairs"))
    return F.array(*(F.struct(F.lit(r.license).alias("license"), F.lit(r.width).alias("width"),
                              F.split(F.lit(r.pairs), ",").cast("array<bigint>").alias("pairs")) for r in rows.collect()))


def texts_inside(pairs: Column, texts: Column) -> Column:
    """The licence texts in a document: an array of (dice, start, license, width) of their best windows.

    Of texts whose windows overlap only the most alike counts. ``pairs`` has the document's pairs in order.
    """
    least = LEAST_DICE / (2 - LEAST_DICE)
    held = F.filter(texts, lambda t: F.when(F.size(pairs) >= least * F.size(t["pairs"]), F.size(
        F.array_intersect(t["pairs"], pairs)) >= least * F.size(t["pairs"])).otherwise(False))

    def best_window(text: Column) -> Column:
        last = F.greatest(F.size(pairs) - text["width"], F.lit(0))
        starts = F.concat(F.sequence(F.lit(0), last, F.ceil(text["width"] * WINDOW_STEP).cast("int")), F.array(last))
        return F.array_max(F.transform(starts, lambda start: F.struct(
            dice(F.array_distinct(F.slice(pairs, start + 1, text["width"])), text["pairs"]).alias("dice"),
            start.alias("start"), text["license"].alias("license"), text["width"].alias("width"))))

    alike = F.filter(F.transform(held, best_window), lambda w: w["dice"] >= LEAST_DICE)
    return F.filter(alike, lambda w: ~F.exists(alike, lambda v: (v > w) & (v["start"] < w["start"] + w["width"])
                                               & (w["start"] < v["start"] + v["width"])))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and licence found in it.

    Columns: the id, ``license``, ``dice`` (that of the best passage), ``n_passages`` and ``passage``
    (the best one, normalised; ties go to the first in text order of the alphabet). Each passage
    counts for its best notice only, and a licence text for one passage. Null and empty texts have no
    passages. Other columns are ignored; rows that repeat an id are taken as parts of one document.
    """
    spark = docs.sparkSession
    shortest = math.ceil(min(len(text.split()) for _, text in NOTICES) / 2)
    lower = F.lower(F.col(text_column))
    marked = (docs.where(reduce(or_, (F.contains(lower, F.lit(mark)) for mark in MARKS)))
              .select(id_column, normalised(F.col(text_column)).alias("_text")))
    found = (marked.select(id_column, F.explode(passages(F.col("_text"))).alias("passage"))
             .where(F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit(""))) >= shortest - 1)
             .select(id_column, "passage", word_pairs(F.col("passage")).alias("pairs"))
             .withColumn("n_pairs", F.size("pairs")))
    # The notices are a fixed list of this library, a few hundred short rows after the sizes.
    compared = found.join(F.broadcast(templates_by_size(spark)), "n_pairs").select(
        id_column, "passage", "license", dice(F.col("pairs"), F.col("template_pairs")).alias("dice"))
    notices = (compared.where(F.col("dice") >= LEAST_DICE).groupBy(id_column, "passage")
               .agg(F.max(F.struct("dice", "license")).alias("best"))
               .select(id_column, "passage", "best.dice", "best.license"))
    whole = (marked.select(id_column, words_of(F.col("_text")).alias("_words"))
             .select(id_column, "_words", F.explode(F.array(pairs_in_order(F.col("_words")))).alias("_pairs"))
             .select(id_column, "_words", F.inline(texts_inside(F.col("_pairs"), license_texts(spark)))))
    texts = whole.select(id_column, F.array_join(F.slice("_words", F.col("start") + 1, F.col("width") + 1), " ").alias("passage"),
                         "dice", "license")
    return notices.unionByName(texts).groupBy(id_column, "license").agg(
        F.max("dice").alias("dice"), F.count("*").alias("n_passages"),
        F.min(F.struct(-F.col("dice"), F.col("passage")))["passage"].alias("passage"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in every document of the ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
