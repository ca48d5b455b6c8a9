"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words. Each term's 128-bit hash votes with the
term's weight for or against every bit, and the majority sets the bit. Texts that share most of
their terms therefore differ in few bits, and unrelated ones in about half.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved, words

BITS = 128
#: A term weighs as much as it has characters, up to this many: long terms say more about a text.
LARGEST_WEIGHT = 16
#: The columns that name a document.
NAME = ["id", "row"]
LOW_LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """``keys`` with ``high`` and ``low``, the two halves of the fingerprint of each key's text.

    A null text, or one without words, has fingerprint 0. Rows that repeat a key add up, so equal
    texts under a key give the fingerprint of one. One long counts the votes for two bits, 32 bits
    apart, which takes 64 sums for the 128 bits.
    """
    pairs = F.arrays_zip("_words", F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1))).alias("_next"))
    characters = F.length("_words") + F.coalesce(F.length("_next"), F.lit(0))
    weight = F.least(F.coalesce(characters, F.lit(0)), F.lit(LARGEST_WEIGHT)).cast("long")
    terms = (texts.select(*keys, words(F.coalesce(F.col(text_column), F.lit(""))).alias("_words"))
             .select(*keys, F.inline_outer(pairs))
             .select(*keys, weight.alias("_weight"), F.xxhash64("_words", "_next").alias("_a"),
                     F.xxhash64("_next", F.lit(1), "_words").alias("_b")))
    votes = [F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(LOW_LANES)) * F.col("_weight")).alias(f"{half}{k}")
             for half in ("_a", "_b") for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)

    def half(name: str) -> Column:
        bits = F.lit(0).cast("long")
        for k in range(32):
            for lane, count in ((k, F.col(f"{name}{k}").bitwiseAND(F.lit(0xFFFFFFFF))),
                                (k + 32, F.shiftrightunsigned(f"{name}{k}", 32))):
                bits = bits.bitwiseOR(F.shiftleft((2 * count > F.col("_all")).cast("long"), lane))
        return F.coalesce(bits, F.lit(0).cast("long"))

    return counted.select(*keys, half("_a").alias("high"), half("_b").alias("low"))


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints, given as structs of ``high`` and ``low``."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    return 1 - distance(a, b) / BITS


def within_radius(queries: DataFrame, all_prints: DataFrame, radius: int = 4) -> DataFrame:
    """All pairs of a query fingerprint and another different one at most ``radius`` bits apart.

    Both frames have distinct ``high`` and ``low``. The bits are cut into ``radius + 2`` blocks, so
    at least two blocks of such a pair agree. There is one table for each choice of two blocks,
    keyed by their bits, and a join on table and key meets every pair; no pair is missed. Columns:
    ``high``, ``low`` of the query, ``other``.

    Spark judges the size of a side before its rows are copied to the tables. So the join is told to
    sort and merge: broadcast, all copies would have to fit into the driver's memory.
    """
    per_half = -(-(radius + 2) // 2)
    width = 64 // per_half
    blocks = []
    for half in ("high", "low"):
        for k in range(per_half):
            bits = 64 - width * k if k == per_half - 1 else width
            cut = F.shiftrightunsigned(half, width * k)
            blocks.append(cut if bits == 64 else cut.bitwiseAND(F.lit((1 << bits) - 1)))
    tables = F.array(*(F.xxhash64(F.lit(n), blocks[i], blocks[j])
                       for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))))
    left = queries.select(F.struct("high", "low").alias("query"), F.explode(tables).alias("key"))
    right = all_prints.select(F.struct("high", "low").alias("other"), F.explode(tables).alias("key"))
    near = (left["key"] == right["key"]) & (distance(F.col("query"), F.col("other")).between(1, radius))
    return left.join(right.hint("merge"), near).select("query.high", "query.low", "other").distinct()


def named_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) with a name for each document: ``id`` and ``row``.

    Rows that repeat an id and its text have one name; a null id sorts before all others.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("id"),
                       F.xxhash64(F.col("doc_id").isNotNull(), text).alias("row"), text.alias("text"))


def neighbours(named: DataFrame) -> DataFrame:
    """For each document, the names of the one ``before`` it, with half of its length, and ``after`` it.

    The last document is followed by the first. Only names are sorted, in ranges of about equal size,
    however far apart the ids are; the ends of the ranges are then looked up in their neighbours.
    """
    entry = F.struct(*NAME, "half")
    ranges = saved(named.select(*NAME, F.floor(F.length("text") / 2).cast("int").alias("half")).distinct()
                   .repartitionByRange(*NAME).withColumn("range", F.spark_partition_id()))
    ends = ranges.groupBy("range").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    order, all_ranges = Window.orderBy("range"), Window.partitionBy()
    around = ends.select("range", F.coalesce(F.lag("last").over(order), F.max("last").over(all_ranges)).alias("last"),
                         F.coalesce(F.lead("first").over(order), F.min("first").over(all_ranges)).alias("first"))
    inside = Window.partitionBy("range").orderBy(*NAME)
    return ranges.join(around, "range").select(*NAME, F.coalesce(F.lag(entry).over(inside), "last").alias("before"),
                                               F.coalesce(F.lead(entry).over(inside), "first").alias("after"))


def edited_documents(named: DataFrame, around: DataFrame) -> DataFrame:
    """Each named ``text`` with its ``edited`` copy: the second half replaced by the start of the next document.

    Texts are shuffled by name, and their beginnings once more to the document before them.
    """
    starts = named.join(around, NAME).select("before.id", "before.row", F.substring("text", F.lit(1), F.col("before.half")).alias("start"))
    kept = F.length("text") - F.floor(F.length("text") / 2).cast("int")
    return named.join(starts.groupBy(*NAME).agg(F.any_value("start").alias("start")), NAME).select(
        *NAME, "text", F.concat(F.substring("text", F.lit(1), kept), "start").alias("edited"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy replaces the document's second half by the start of the next document, in the
    order of ids; documents that share an id are ordered by a hash of their text. ``near_documents``
    counts, for every twentieth id, the other documents whose fingerprint lies within 4 bits; it is
    null for the rest. Null texts are empty, rows with a null id count too, and repeated rows stay.
    """
    named = named_documents(read_table(spark, folder, "documents"))
    around = saved(neighbours(named))
    variants = edited_documents(named, around).select(*NAME, F.inline(F.array(
        F.struct(F.lit(False).alias("changed"), F.col("text").alias("version")),
        F.struct(F.lit(True).alias("changed"), F.col("edited").alias("version"))))).select(
        "*", F.length("version").cast("long").alias("n"), F.sha2("version", 256).alias("sha256"))
    prints = fingerprints(variants, [*NAME, "changed", "n", "sha256"], "version")
    both = saved(prints.groupBy(*NAME).agg(
        *(F.max(F.when(F.col("changed") == changed, F.col(column))).alias(name) for changed, column, name in (
            (False, "n", "n_chars"), (False, "high", "high"), (False, "low", "low"),
            (True, "sha256", "edited_sha256"), (True, "high", "edited_high"), (True, "low", "edited_low")))))
    following = around.select(*NAME, F.col("after.id").alias("next_id"), F.col("after.row").alias("next_row")).join(
        both.select(F.col("id").alias("next_id"), F.col("row").alias("next_row"), F.col("high").alias("next_high"),
                    F.col("low").alias("next_low")), ["next_id", "next_row"])
    done = saved(named.select("doc_id", *NAME).join(both, NAME).join(following, NAME))
    return describe(done, counted_within_radius(done, F.col("doc_id") % 20 == 0))


def counted_within_radius(prints: DataFrame, asked: Column, radius: int = 4) -> DataFrame:
    """For each fingerprint of an asked row: ``near``, the other rows within ``radius`` bits.

    Equal fingerprints are counted first and searched once, however many rows share them.
    """
    copies = prints.groupBy("high", "low").agg(F.count("*").alias("copies"), F.max(asked).alias("asked"))
    found = within_radius(copies.where("asked"), copies, radius).join(
        copies.select(F.struct("high", "low").alias("other"), "copies"), "other")
    others = found.groupBy("high", "low").agg(F.sum("copies").alias("others"))
    return copies.where("asked").join(others, ["high", "low"], "left").select(
        "high", "low", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("near"))


def describe(done: DataFrame, near: DataFrame) -> DataFrame:
    own, edited, following = (F.struct(F.col(f"{name}high").alias("high"), F.col(f"{name}low").alias("low"))
                              for name in ("", "edited_", "next_"))

    def text(p: Column) -> Column:
        return F.lower(F.concat(F.lpad(F.hex(p["high"]), 16, "0"), F.lpad(F.hex(p["low"]), 16, "0")))

    return done.join(near, ["high", "low"], "left").select(
        "doc_id", "n_chars", "edited_sha256", text(own).alias("fingerprint"), text(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("near")).alias("near_documents"))
