"""Maximal conversations: logged snapshots that a longer conversation contains are dropped.

Chat logs often store a conversation again after every turn, so that each entry is a prefix of a
later one. Every prefix gets a hash that is updated turn by turn; an anti-join then keeps only
conversations that no longer one starts with, and those are rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table

#: Each turn is rendered between these marks.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each conversation and position: a 128-bit hash of its first turns.

    A turn's hash covers its position, role and text. A prefix is the exclusive or of its turns'
    hashes, which a running window updates without holding the conversation. A row that repeats
    (``turn``, ``role``, ``text``) of its conversation counts once. Columns: ``conv_id``,
    ``position`` (from 1), ``hash``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    content = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text", F.length("text")).alias("b"))
    # Repeated rows go before the window, which holds a conversation in one task.
    new = (turns.select("conv_id", "turn", "role", content.alias("content")).distinct()
           .withColumn("position", F.row_number().over(order).cast("long")))
    return new.select("conv_id", "position", F.struct(
        F.bit_xor(F.xxhash64("position", "role", "content.a")).over(running).alias("a"),
        F.bit_xor(F.xxhash64("role", "content.b", "position")).over(running).alias("b")).alias("hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of conversations that no longer one starts with.

    Of equal conversations the one with the smallest id stays; ``n_copies`` counts them all. Rows
    with a null ``conv_id`` belong to no conversation and are left out.
    """
    prefixes = prefix_hashes(turns.where("conv_id is not null"))
    last = Window.partitionBy("conv_id")
    sized = prefixes.withColumn("n_turns", F.max("position").over(last))
    whole = (sized.where("position = n_turns").groupBy("n_turns", "hash")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    inner = sized.where("position < n_turns").select(F.col("position").alias("n_turns"), "hash").distinct()
    return whole.join(inner, ["n_turns", "hash"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render(turns: Column) -> Column:
    """Text of an array of (turn, role, text), in order; a null role or text is empty."""
    return F.array_join(F.transform(F.array_sort(turns), lambda t: F.concat(
        F.lit(TURN_START), F.coalesce(t["role"], F.lit("")), F.lit("\n"), F.coalesce(t["text"], F.lit("")),
        F.lit(TURN_END + "\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each maximal conversation, with its rendered ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, then role and text, nulls first; repeated rows count once.
    """
    chosen = maximal_conversations(turns)
    texts = (turns.select("conv_id", "turn", "role", "text").distinct().join(chosen.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns")))
    return (chosen.join(texts, "conv_id")
            .select("conv_id", "n_turns", "n_copies", render(F.col("turns")).alias("text")))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The maximal conversations of the ``conversations`` table, rendered for training."""
    return format_conversations(read_table(spark, folder, "conversations"))
