"""Training sequences packed from documents under several limits at once.

A sequence may hold a number of tokens, of segments and of tokens that bear loss. Every task packs
its own share of the documents: it keeps a window of pieces and fills one sequence at a time,
always taking the piece whose needs match best what the sequence has left (their dot product).
When no whole piece fits, one is cut to fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.bpe import Encoder, slices, vocabulary
from recordflow.llm.frames import read_table
from recordflow.llm.text_codec import vocabulary_file

SEPARATOR = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. Its length is padded to ``tokens`` unless it is a power of two."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Piece:
    """A part of a document: ``ids`` from ``start`` on; its first ``free`` ids bear no loss."""

    doc: object
    start: int
    ids: np.ndarray
    free: int
    total: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:length], min(self.free, length), self.total),
                Piece(self.doc, self.start + length, self.ids[length:], max(0, self.free - length), self.total))


class Packer:
    """Packs a stream of pieces; ``add`` and ``finish`` yield full sequences as lists of pieces."""

    def __init__(self, limits: Limits, window: int = 512):
        self.limits, self.window, self.pieces = limits, window, []
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.needs = np.zeros((0, 3))

    def add(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        self.push(pieces)
        while len(self.pieces) > self.window or self.needs[:, 0].sum() > 64 * self.limits.tokens:
            yield self.fill(self.limits.tokens)

    def push(self, pieces: list[Piece]) -> None:
        self.pieces += pieces
        self.needs = np.vstack([self.needs, [(len(p.ids), 1, len(p.ids) - p.free) for p in pieces]]) if pieces else self.needs

    def take(self, at: int) -> Piece:
        """Remove a piece from the window; the last one takes its place."""
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at], self.needs[at] = last, self.needs[-1]
        self.needs = self.needs[:-1]
        return piece

    def fill(self, length: int) -> list[Piece]:
        """One sequence of up to ``length`` tokens from the window."""
        left, sequence = np.minimum(self.capacity, [length, np.inf, np.inf]), []
        while self.pieces and left.min() >= 1:
            match = (self.needs / self.capacity) @ (left / self.capacity)
            fits = (self.needs <= left).all(axis=1)
            if left[1] == 1:  # the last segment fills the rest if any piece is long enough
                fits &= self.needs[:, 0] >= left[0]
            if fits.any():
                piece = self.take(int(np.argmax(np.where(fits, match, -1))))
            else:
                piece = self.take(int(np.argmax(self.needs[:, 0])))
                room = min(int(left[0]), piece.free + int(left[2]))
                if room < len(piece.ids):
                    piece, rest = piece.cut(room)
                    self.push([rest])
            sequence.append(piece)
            left -= [len(piece.ids), 1, len(piece.ids) - piece.free]
        return sequence

    def finish(self) -> Iterator[list[Piece]]:
        """The rest of the window: full sequences, then ones whose lengths are powers of two."""
        while self.pieces:
            tokens = int(self.needs[:, 0].sum())
            yield self.fill(self.limits.tokens if tokens >= self.limits.tokens else 1 << tokens.bit_length() - 1)


def pack_documents(docs: DataFrame, content: str, limits: Limits = Limits(), id_column: str = "doc_id",
                   text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """Pieces of packed sequences, one row each.

    A document's tokens are those of its text, then ``SEPARATOR``. With ``prompt_column`` the
    prompt's tokens come first and bear no loss. Columns: the id, ``start`` (the document's tokens
    before this piece), ``length``, ``loss_tokens``, ``doc_tokens``, ``sequence_id``, ``offset`` (in
    the sequence) and ``token_ids`` (little-endian 32-bit). Null texts are empty; repeated rows are
    packed as often as they occur; other columns are ignored.

    Each input partition is packed by itself, without a shuffle. A task holds a window of pieces
    and one slice of texts, and an executor that is lost only repeats its own partitions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    names = [id_column, "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(vocabulary(shared.value)), Packer(limits)
        number = TaskContext.get().partitionId() << 36

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            table = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    table.append((p.doc, p.start, len(p.ids), len(p.ids) - p.free, p.total, number, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                number += 1
            if table:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*table), kinds)], names)

        kinds = None
        for batch in batches:
            kinds = [batch.schema.types[0], *[pa.int64()] * 6, pa.binary()]
            keys, done = batch.column(0).to_pylist(), 0
            for texts in slices(batch.column(1)):
                pieces = []
                ids, ends = encoder.encode(texts)
                before = encoder.encode([t.as_py() or "" for t in batch.column(2).slice(done, len(texts))]) if prompt_column else None
                for i in range(len(texts)):
                    prompt = before[0][before[1][i]:before[1][i + 1]] if before else ids[:0]
                    own = np.concatenate([prompt, ids[ends[i]:ends[i + 1]], [SEPARATOR]]).astype("<u4")
                    pieces.append(Piece(keys[done + i], 0, own, len(prompt), len(own)))
                done += len(texts)
                yield from rows(packer.add(pieces))
        yield from rows(packer.finish())

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column, *([prompt_column] if prompt_column else [])).mapInArrow(
        pack, f"`{id_column}` {kind}, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,"
              " sequence_id bigint, offset bigint, token_ids binary")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of up to 4096 tokens, with a checksum of each piece."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
