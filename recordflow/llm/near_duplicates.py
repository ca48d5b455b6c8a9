"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash tables. A table's key combines a value from one collection of short
hashes with one from another, so that m + m collections serve m * m tables. Documents that meet in
a table, directly or through others, form a cluster; inside the clusters all links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.frames import read_table, saved

#: Collections on each side, and minhashes in each value. At a similarity of 0.85 a pair meets in
#: some table with probability 0.9996, at 0.8 with 0.997, at 0.2 with 0.005 and at 0.1 with 0.0001.
COLLECTIONS, VALUES = 9, 3
#: Shingles that one task compares at a time; larger clusters are cut into parts.
LARGEST_GROUP = 2_000_000


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; a shorter text is one run.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        total = (total ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def minhashes(shingle_set: np.ndarray) -> np.ndarray:
    """The values of all collections, left side first."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, 2 * COLLECTIONS * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_set), 1 << 15):
        mixed = shingle_set[start:start + (1 << 15), None] * factors
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum(least, mixed.min(axis=0))
    joined = least.reshape(-1, VALUES)
    value = joined[:, 0]
    for i in range(1, VALUES):
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + joined[:, i]
    return value


def signatures(docs: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Per document: ``doc``, the size and a 128-bit hash of its set, and its collections' values."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = shingles(text.as_py(), width)
                mixed = (s ^ (s >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mixed).view(np.int64))
                             if len(s) else 0, minhashes(s).view(np.int64) if len(s) else None))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))))], ["doc", "size", "sum", "mix", "values"])

    return docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(
        sign, "doc bigint, size bigint, sum bigint, mix bigint, values array<bigint>")


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links from the documents that meet in a table to the smallest of them.

    A value that only one document has can meet nothing, so just the others are combined to keys.
    """
    values = signed.select("doc", F.posexplode("values").alias("place", "value"))
    shared = values.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1")
    combined = values.join(shared, ["place", "value"], "left_semi").groupBy("doc").agg(
        F.collect_list(F.struct("place", "value")).alias("all")).select(
        "doc", *(F.filter("all", lambda v: (v["place"] < COLLECTIONS) == left).alias(name) for name, left in (("left", True), ("right", False))))
    keys = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    tables = combined.select("doc", F.explode(keys).alias("key"))
    smallest = tables.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return tables.join(smallest.select("key", "first"), "key").where("doc != first").select("doc", "first").distinct()


def confirmed_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through others.

    Walks through the links from set to set. Each step compares one set with all that are not yet
    reached, so nothing is compared twice and no pairs are stored.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)
    group, marked = np.full(len(sets), -1), np.zeros(codes.max() + 1, bool)
    open_codes, open_owners = codes, owners
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], waiting = first, [first]
        while waiting:
            at = waiting.pop()
            own = codes[ends[at] - sizes[at]:ends[at]]
            marked[own] = True
            shared = np.bincount(open_owners[marked[open_codes]], minlength=len(sets))
            marked[own] = False
            found = np.flatnonzero((group < 0) & (shared > 0) & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            if len(found):
                group[found] = first
                waiting += found.tolist()
                still = group[open_owners] < 0
                open_codes, open_owners = open_codes[still], open_owners[still]
    return group


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when 100 times the size of their sets' intersection is at least ``percent``
    times that of the union. ``component_id`` is the smallest id reachable over links, and the
    document that has it is ``kept``. Null texts and texts without words are linked with nothing.
    Ids are whole numbers; rows without one are left out, and rows that repeat one share its result.

    Equal sets are taken together before anything else, however many there are. A cluster with more
    than ``largest_group`` shingles is cut into parts that are compared two at a time.
    """
    signed = saved(signatures(docs, width, id_column, text_column))
    content = ["size", "sum", "mix"]
    different = signed.where("size > 0").groupBy(*content).agg(F.min("doc").alias("doc"))
    firsts = signed.join(different.select("doc"), "doc", "left_semi").dropDuplicates(["doc"])
    clusters = connected_components(candidate_links(firsts))
    members = clusters.join(firsts.select(F.col("doc").alias("node"), "size"), "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / largest_group).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: (p != part) | (F.col("parts") == 1))
    groups = members.join(parts, "component").select(
        F.col("node").alias("doc"), "component", F.explode(F.transform(others, lambda p: F.struct(
            F.least(p, part).alias("a"), F.greatest(p, part).alias("b")))).alias("pair"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).join(groups, "doc")

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("text")
        group = confirmed_links([shingles(texts[int(i)].as_py(), width) for i in order], percent)
        return pa.table({"doc": ids[order], "first": ids[order][group]})

    links = texts.groupBy("component", "pair").applyInArrow(confirm, "doc bigint, first bigint")
    components = connected_components(links)
    known = different.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        *content, F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc")
    return signed.join(known, content, "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        (F.col("doc") == component).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
