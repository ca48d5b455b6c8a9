"""Token ids for whole texts, with a lexicon of the corpus's frequent words.

The words of all texts are counted, and the most frequent are compiled, with their ids, into a
minimal acyclic transducer: an automaton in which words share beginnings and endings, and whose
transitions add up to the number of the word that they spell. Every executor gets the automaton as
one file and maps it into memory. Words outside the lexicon are merged one by one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recordflow.llm.bpe import FIRST_SPECIAL, Encoder, Vocabulary, Words, slices, vocabulary
from recordflow.llm.frames import read_table, saved

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 100_000
LONGEST_WORD = 32
#: A transition's key is its state and, below it, its code point.
POINT_BITS = 21


def vocabulary_file(folder: str | None = None) -> str:
    """The content of the vocabulary file in a folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def compile_lexicon(entries: dict[str, list[int]]) -> np.ndarray:
    """The transducer of words and their ids as one array, for ``Lexicon``.

    Words are added in order. Once a word leaves the path of the one before, the states behind it
    are final and equal ones are merged, so that the automaton is minimal at any time.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = []  # words that each state leads to
    states: list[tuple] = []
    path: list[list] = [[False, []]]  # states not yet final: accepts, [(point, state)]

    def close(length: int, word: str) -> None:
        while len(path) > length:
            accepts, edges = path.pop()
            state = (accepts, *edges)
            if state not in known:
                known[state] = len(states)
                states.append(state)
                sizes.append(accepts + sum(sizes[to] for _, to in edges))
            if path:
                path[-1][1].append((ord(word[len(path) - 1]), known[state]))

    last = ""
    for word in sorted(entries):
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    close(0, last)
    edges = []
    for number, (accepts, *out) in enumerate(states):
        before = int(accepts)
        for point, to in out:
            edges.append((number << POINT_BITS | point, to, before))
            before += sizes[to]
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    ids = [entries[word] for word in sorted(entries)]
    return np.concatenate([[len(states), len(table), len(ids)], table.T.ravel(), [s[0] for s in states],
                           np.cumsum([0, *map(len, ids)]), [i for word in ids for i in word]]).astype(np.int64)


class Lexicon:
    """Looks up many words at once in a compiled transducer."""

    def __init__(self, data: np.ndarray):
        states, edges, words = (int(n) for n in data[:3])
        cuts = np.cumsum([3, edges, edges, edges, states, words + 1])
        self.keys, self.to, self.before, self.accepts, self.ends = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids, self.start = data[cuts[-1]:], states - 1

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are known, how many ids each has, and the known ones' ids in a row."""
        lengths = words.ends - words.starts
        state, number = np.full(len(lengths), self.start), np.zeros(len(lengths), np.int64)
        alive = np.flatnonzero(lengths <= LONGEST_WORD) if len(self.keys) else np.zeros(0, np.int64)
        known = np.zeros(len(lengths), bool)
        for step in range(LONGEST_WORD + 1):
            done = lengths[alive] == step
            known[alive[done]] = self.accepts[state[alive[done]]] == 1
            alive = alive[~done]
            if not len(alive):
                break
            keys = state[alive] << POINT_BITS | words.points[words.starts[alive] + step]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[found] == keys
            alive, found = alive[hit], found[hit]
            state[alive] = self.to[found]
            number[alive] += self.before[found]
        first, counts = self.ends[number[known]], np.zeros(len(lengths), np.int64)
        each = counts[known] = self.ends[number[known] + 1] - first
        places = np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())
        return known, counts, self.ids[places].astype(np.int32)


@lru_cache(2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def word_counts(docs: DataFrame, content: str, text_column: str = "text") -> DataFrame:
    """How often each word of the vocabulary's word pattern occurs in all texts: word, n."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, counts = vocabulary(shared.value).special, Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for texts in slices(batch.column(0)):
                words = Words(texts, special)
                marks = words.points[words.starts]
                ordinary = (words.ends - words.starts <= LONGEST_WORD) & ((marks < FIRST_SPECIAL) | (marks >= 0xE000))
                often = np.bincount(words.which, minlength=len(marks))
                for first, end, n in zip(words.starts[ordinary].tolist(), words.ends[ordinary].tolist(), often[ordinary].tolist()):
                    counts[words.text[first:end]] += n
                if len(counts) > 200_000:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text_column).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ship_lexicon(docs: DataFrame, content: str, size: int = LEXICON_WORDS, text_column: str = "text") -> str:
    """Compile the most frequent words and send them to the executors; returns the file's name.

    A word enters if it occurs 2 ** k times or more, with the smallest k that leaves at most ``size``
    words. The driver only gets a count for each k and these words, however large the corpus is.
    """
    vocab = vocabulary(content)
    counts = saved(word_counts(docs, content, text_column).withColumn("k", F.floor(F.log2("n")).cast("int")))
    least, words = 64, 0
    for k, n in sorted(((row["k"], row["n"]) for row in counts.groupBy("k").agg(F.count("*").alias("n")).collect()), reverse=True):
        words += n
        if words > size:
            break
        least = k
    top = counts.where(F.col("k") >= least).select("word").collect()
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, compile_lexicon(vocab.merge_words([row["word"] for row in top])))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_texts(docs: DataFrame, content: str, lexicon: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id column and ``token_ids`` (array<int>) of each row's whole text.

    A null or empty text has no ids. Repeated rows stay repeated; other columns are ignored.
    ``lexicon`` is a file from ``ship_lexicon``; it changes the speed, not the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(shared.value), mapped_lexicon(lexicon))
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))], [id_column, "token_ids"])
                row += len(texts)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, token_ids array<int>")


def decode_texts(encoded: DataFrame, content: str) -> DataFrame:
    """``encoded`` with ``decoded``: the vocabulary strings of ``token_ids``, joined by spaces.

    The vocabulary has no decoder of its own, so bytes and word ends stay as it writes them.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(vocabulary(shared.value).strings, pa.string())
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = part.column("token_ids")
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(tokens, " ")], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs, content = read_table(spark, folder, "documents"), vocabulary_file()
    encoded = encode_texts(docs, content, ship_lexicon(docs, content))
    return decode_texts(encoded, content).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
