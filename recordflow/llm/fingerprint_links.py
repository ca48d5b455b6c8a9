"""Near-duplicate documents by SimHash fingerprints, linked with the help of reference fingerprints.

A fingerprint's distances to fixed reference fingerprints are its coordinates. They are kept block by
block of the 64 bits. Two fingerprints within the radius agree in all coordinates of at least three
blocks, so joins on the coordinates of three blocks meet every such pair. They also differ in no whole
coordinate by more than the radius, which discards most other pairs before their bits are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.frames import read_table, saved

HASH_SEED = 42
#: Sixteen reference fingerprints tell all values of a block apart.
REFERENCES = np.random.default_rng(1).integers(0, 1 << 64, 16, np.uint64)
#: Blocks whose coordinates make a key.
AGREEING = 3
#: Different fingerprints of one key that a task compares at a time; more are cut into parts.
LARGEST_GROUP = 1 << 14
#: Bytes of a text that are cut into words at a time.
PIECE = 1 << 20


def shingle_hashes(text: str | None, width: int) -> Iterator[np.ndarray]:
    """The hashes of all runs of ``width`` words, repeats included, some at a time; fewer words are
    one run. A-Z is in lower case, and one space stands between words."""
    data, start, words, first = (text or "").encode().lower(), 0, [], True
    while start < len(data):
        gap = re.compile(rb"[\x20\x09-\x0D]").search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        words, start = words + data[start:end].split(), end
        runs = [b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)]
        if not runs and first and words and end == len(data):
            runs = [b" ".join(words)]
        if runs:
            yield np.fromiter((xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs), np.uint64, len(runs))
            words, first = words[len(runs):], False


def fingerprint(text: str | None, width: int) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; without words, 0."""
    ones, count = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, width):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def block_keys(bits: Column, radius: int) -> tuple[list[Column], list[Column]]:
    """For each block, a hash of its distances to all references; for each choice of three blocks, a key.

    With three blocks more than the radius, three are left where two fingerprints agree.
    """
    edges = np.linspace(0, 64, radius + AGREEING + 1).astype(int)
    signed = [int(r) for r in REFERENCES.view(np.int64)]
    masks = [int(np.uint64((1 << int(b)) - (1 << int(a))).view(np.int64)) for a, b in zip(edges, edges[1:])]
    blocks = [F.xxhash64(*(F.bit_count(bits.bitwiseXOR(F.lit(r)).bitwiseAND(F.lit(mask))) for r in signed)).alias(f"block{i}")
              for i, mask in enumerate(masks)]
    return blocks, [F.xxhash64(F.lit(n), *(f"block{i}" for i in chosen))
                    for n, chosen in enumerate(combinations(range(len(masks)), AGREEING))]


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Enough links to connect all fingerprints that are connected, as pairs of arrays.

    Walks from fingerprint to fingerprint and compares each with those not reached yet.
    """
    coordinates = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    unreached = np.arange(len(prints))
    while len(unreached) > 1:
        waiting, unreached = [unreached[0]], unreached[1:]
        while waiting and len(unreached):
            at = waiting.pop()
            near = np.abs(coordinates[unreached] - coordinates[at]).max(axis=1) <= radius
            near[near] = np.bitwise_count(prints[unreached[near]] ^ prints[at]) <= radius
            found, unreached = unreached[near], unreached[~near]
            if len(found):
                yield np.full(len(found), prints[at]), prints[found]
                waiting += found.tolist()


def links(prints: DataFrame, radius: int = 3, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``radius`` bits apart, directly or
    through others. ``prints`` has one column, ``print``, of different longs.

    A key with more than ``largest_group`` fingerprints is cut into parts, two of which meet at a time.
    """
    blocks, keys = block_keys(F.col("print"), radius)
    met = prints.select("print", *blocks).select("print", F.explode(F.array(*keys)).alias("key"))
    shared = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / largest_group)
    part = F.pmod(F.xxhash64("print"), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.struct(
        F.least(p, part).alias("low"), F.greatest(p, part).alias("high")))
    groups = met.join(shared, "key").select("key", "print", F.explode(F.filter(
        pairs, lambda p: (p["low"] != p["high"]) | (parts == 1))).alias("pair")).select("key", "pair.*", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            found = [pair for group in np.split(rows[:, 3].view(np.uint64), starts) for pair in spanning_links(group, radius)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

        rows = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate((rows, np.column_stack([column.to_numpy() for column in batch.columns])))
            last = int((rows[:, :3] == rows[-1, :3]).all(axis=1).argmax())  # this group may go on
            yield from linked(np.ascontiguousarray(rows[:last]))
            rows = rows[last:]
        yield from linked(np.ascontiguousarray(rows))

    group = ["key", "low", "high"]
    return groups.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def linked_documents(docs: DataFrame, width: int = 5, radius: int = 3, id_column: str = "doc_id",
                     text_column: str = "text", largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; ``component_id``
    is the smallest id reachable. Null texts and texts without words have the fingerprint zero and are
    linked like any other. Repeated rows stay. A row without an id gets the component of the
    documents it is linked with, or null if none of them has an id. Other columns are ignored.

    Equal fingerprints are taken together before anything else, however many there are.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), width) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "print"])

    signed = saved(docs.select(id_column, text_column).mapInArrow(sign, f"doc {id_type}, print long"))
    different = signed.groupBy("print").agg(F.min("doc").alias("first"))
    reached = connected_components(links(different.select("print"), radius, largest_group)).withColumnRenamed("node", "print")
    placed = different.join(reached, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(smallest, "component").select("print", "component_id")
    return signed.join(known, "print").select(
        F.col("doc").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints of three-word shingles differ in at most 3 bits."""
    return linked_documents(read_table(spark, folder, "documents"), width=3)
