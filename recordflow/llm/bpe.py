"""Exact byte-pair encoding of texts with a word vocabulary, for whole batches at a time.

The vocabulary file has the JSON format of the ``tokenizers`` library: texts are composed (NFC) and
lower-cased, split into words, and each word's bytes are merged by rank, the last one carrying an
end-of-word mark. A batch is split by array operations, and each different word is resolved once.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.normalizers import NFC, Lowercase

SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
#: Special tokens are held as code points that valid text cannot have.
FIRST_SPECIAL = 0xD800
SLICE = 1 << 19
#: Bytes of a word beyond which it is merged by itself.
LONG_WORD = 64
NO_PAIR = 1 << 62
#: Suffixes that stay with an apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
BASE = 0x2545F4914F6CDD1D
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and numbers of Unicode 16, which Python's character tables may not have yet: first and last.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0))
NEW_NUMBERS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))
#: Letters whose lower case is newer than Python's character tables.
NEW_CAPITALS = re.compile("[\u1c89\ua7cb-\ua7dc\U00010d50-\U00010d65\U00016ea0-\U00016eb8]")


@lru_cache(1)
def character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for point in range(0x110000):
        if kind := kinds.get(unicodedata.category(chr(point))[0]):
            classes[point] = kind
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            classes[first:last + 1] = kind
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    classes[FIRST_SPECIAL:0xE000] = SPECIAL
    return classes


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for hashes of substrings."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("\xa1"), ord("\xac") + 1), *range(ord("\xae"), ord("\xff") + 1)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class Pairs:
    """What pairs of ids merge to, for many pairs at once: rank << 32 | merged id, so the least comes first.

    A pair has its place in a hash table; the few whose place was taken are in a second one, in which
    all places differ.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        rows, self.tables, draw = np.arange(len(keys)), [], np.random.default_rng(1)
        while len(rows):
            factor, shift = draw.integers(1 << 62, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1), np.uint64(44)
            places, first = np.unique((keys[rows] * factor) >> shift, return_index=True)
            if self.tables and len(first) < len(rows):
                continue
            table = np.full(1 << 20, len(keys), np.int32)
            table[places] = rows[first]
            self.tables.append((factor, shift, table))
            rows = np.delete(rows, first)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.atleast_1d(left).astype(np.uint64) << np.uint64(32) | np.atleast_1d(right).astype(np.uint64)
        merged = np.full(len(keys), NO_PAIR)
        for factor, shift, table in self.tables:
            rows = table[(keys * factor) >> shift]
            at = np.flatnonzero(rows < len(self.keys))
            at = at[self.keys[rows[at]] == keys[at]]
            merged[at] = self.values[rows[at]]
        return merged


class Vocabulary:
    """Ids, merges and special tokens of a vocabulary file's content."""

    def __init__(self, content: str):
        data = json.loads(content)
        ids, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = [""] * (1 + max(*ids.values(), *self.special.values()))
        for token, number in (*ids.items(), *self.special.items()):
            self.strings[number] = token
        self.inner = np.array([ids[c] for c in byte_characters()])
        self.last = np.array([ids[c + end] for c in byte_characters()])
        merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(data["model"]["merges"])}
        self.pairs = Pairs(np.fromiter(merges, np.uint64), np.fromiter(merges.values(), np.int64))

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words at once, given as their bytes in a row and how many each has.

        In each round every word merges its pair of lowest rank, the leftmost one, until it has none
        left. Returns the words in the order in which they were done, how many ids each has, and the ids.
        """
        ids, ends = self.inner[data], np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        words, n, done = np.arange(len(sizes)), sizes.copy(), []
        if (long := n > LONG_WORD).any():
            parts = np.split(ids, ends[:-1])
            done = [([w], [len(merged)], merged) for w in np.flatnonzero(long) for merged in [self.merge_long(parts[w].tolist())]]
            ids, words, n = ids[np.repeat(~long, n)], words[~long], n[~long]
        values = np.full(len(ids), NO_PAIR)
        values[:-1] = self.pairs(ids[:-1], ids[1:])
        values[np.cumsum(n) - 1] = NO_PAIR
        while len(words):
            best = np.minimum.reduceat(values, np.cumsum(n) - n)
            ready = best == NO_PAIR
            if ready.any():
                taken = np.repeat(ready, n)
                done.append((words[ready], n[ready], ids[taken]))
                ids, values, words, n, best = ids[~taken], values[~taken], words[~ready], n[~ready], best[~ready]
            equal = np.flatnonzero(values == np.repeat(best, n))
            at = equal[np.searchsorted(equal, np.cumsum(n) - n)]
            ids[at] = best & 0xFFFFFFFF
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, values, n = ids[keep], values[keep], n - 1
            at, ends = at - np.arange(len(at)), np.cumsum(n)
            values[at] = NO_PAIR
            left, right = at[at > ends - n] - 1, at[at + 1 < ends]
            changed = np.concatenate([left, right])
            values[changed] = self.pairs(ids[changed], ids[changed + 1])
        return tuple(np.concatenate(parts).astype(np.int64) for parts in zip(*done)) if done else (np.zeros(0, np.int64),) * 3

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of pairs, for one word of any length."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(m, i, a, b) for i, (m, a, b) in enumerate(zip(self.pairs(np.array(ids[:-1]), np.array(ids[1:])).tolist(), ids, ids[1:]))
                if m != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged & 0xFFFFFFFF, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (m := int(self.pairs(ids[a], ids[b])[0])) != NO_PAIR:
                    heapq.heappush(heap, (m, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def merge_words(self, words: list[str]) -> dict[str, list[int]]:
        """The ids of each word."""
        data = [word.encode() for word in words]
        order, counts, ids = self.merge(np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data], np.int64))
        return {words[w]: part.tolist() for w, part in zip(order, np.split(ids, np.cumsum(counts)[:-1]))}


@lru_cache(2)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


class Words:
    """The words of some texts: places in ``text``, which word each is, and the words of each text."""

    def __init__(self, texts: list[str], special: dict[str, int]):
        self.text = "\n".join(normalised(t, special) for t in texts) + "\n"
        points = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = character_classes()[points]
        begins = kinds != SPACE
        begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER) | (kinds[1:] == SPECIAL)
        self.join_contractions(kinds, begins)
        stops = np.flatnonzero(begins | (kinds == SPACE))
        at = np.flatnonzero(begins[stops])
        starts, ends = stops[at], stops[at + 1]
        up, down = powers(1 << int(len(points)).bit_length())
        sums = np.zeros(len(points) + 1, np.uint64)
        mixed = (points + np.uint64(0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
        np.cumsum((mixed ^ (mixed >> np.uint64(32))) * up[:len(points)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        self.which, first = self.grouped(hashes)
        if not self.equal_within_groups(points, starts, ends, first):
            self.which, first = self.grouped(np.array([self.text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], object))
        self.points, self.starts, self.ends = points, starts[first], ends[first]
        limits = np.flatnonzero(points == 10)
        self.bounds = np.concatenate([[0], np.searchsorted(starts, limits)])

    @staticmethod
    def grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each word, and the first word of each group."""
        which, different = pd.factorize(names)
        first = np.zeros(len(different), np.int64)
        first[which[::-1]] = np.arange(len(names))[::-1]
        return which, first

    def equal_within_groups(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> bool:
        """Whether all words of a group have the same characters: different words may have one hash."""
        sizes, model = ends - starts, first[self.which]
        if (sizes != sizes[model]).any():
            return False
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return bool((points[places] == points[places + np.repeat(starts[model] - starts, sizes)]).all())

    def bytes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of some words in a row, and how many each has."""
        sizes = self.ends[chosen] - self.starts[chosen]
        ends = np.cumsum(sizes)
        points = self.points[np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - ends + sizes, sizes)]
        data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
        if len(data) > len(points):
            before = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
            sizes = before[ends] - before[ends - sizes]
        return data, sizes

    def join_contractions(self, kinds: np.ndarray, begins: np.ndarray) -> None:
        """A word that starts with an apostrophe takes one of the ``CONTRACTIONS`` with it."""
        at = self.text.find("'")
        while at >= 0:
            if begins[at] and kinds[at + 1] == LETTER:
                for suffix in CONTRACTIONS:
                    if self.text.startswith(suffix, at + 1):
                        begins[at + 1] = False
                        begins[at + 1 + len(suffix)] = kinds[at + 1 + len(suffix)] != SPACE
                        break
            at = self.text.find("'", at + 1)


def normalised(text: str, special: dict[str, int]) -> str:
    """Composed lower-case text on one line; sigma has one lower-case form here."""
    for n, token in enumerate(special):
        if token in text:
            text = text.replace(token, chr(FIRST_SPECIAL + n))
    if not text.isascii():
        if not unicodedata.is_normalized("NFC", text):
            text = NFC().normalize_str(text)
        text = text.replace("Σ", "σ")
        if NEW_CAPITALS.search(text):
            text = "".join(Lowercase().normalize_str(c) if NEW_CAPITALS.match(c) else c for c in text)
    return text.replace("\n", " ").lower()


def slices(column: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about ``SLICE`` characters together, nulls as empty; a longer one ends its slice."""
    texts, size = [], 0
    for text in column:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


class Encoder:
    """Encodes texts; ``lookup`` may resolve words from a lexicon before the rest are merged.

    ``lookup`` gets the ``Words`` and returns (known, counts, ids): which words it knows, how many
    ids each has, and their ids in a row.
    """

    def __init__(self, vocab: Vocabulary, lookup: Callable | None = None):
        self.vocab, self.lookup = vocab, lookup
        self.numbers = np.array([*vocab.special.values()], np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (int32), and where each text's begin and the last ends."""
        words = Words(texts, self.vocab.special)
        marks = words.points[words.starts]
        special = (marks >= FIRST_SPECIAL) & (marks < 0xE000)
        rest, parts = ~special, [(np.flatnonzero(special), np.ones(special.sum(), np.int64), self.numbers[marks[special] - FIRST_SPECIAL])]
        if self.lookup:
            known, counts, found = self.lookup(words)
            parts.append((np.flatnonzero(known), counts[known], found))
            rest &= ~known
        chosen = np.flatnonzero(rest)
        order, counts, ids = self.vocab.merge(*words.bytes(chosen))
        parts.append((chosen[order], counts, ids))
        order, sizes, flat = (np.concatenate(column) for column in zip(*parts))
        counts, places = np.zeros(len(marks), np.int64), np.zeros(len(marks), np.int64)
        counts[order], places[order] = sizes, np.cumsum(sizes) - sizes
        each = counts[words.which]
        ends = np.concatenate([[0], np.cumsum(each)])
        picked = np.repeat(places[words.which] - ends[:-1], each) + np.arange(ends[-1])
        return flat.astype(np.int32)[picked], ends[words.bounds]
