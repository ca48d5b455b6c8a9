"""Links between fingerprints against a plain version, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from recordflow.llm import fingerprint_links
from recordflow.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    first = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if first[i] != first[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                first = [min(first[i], first[j]) if f in (first[i], first[j]) else f for f in first]
    return first


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(fingerprint_links, "PIECE", 50)
    draw = random.Random(3)
    words = [draw.choice(["Ärger", "TEA", "x", "cup\xa0a", "İ", "😀"]) + str(draw.randint(0, 900)) for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one two", "one  TWO", " ".join(words), "\n".join(words).upper(), " ".join(words[:-1]),
             " ".join(words[:200] + ["new"] + words[201:]), " ".join(words[200:]), "a b c " * 900]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[6], "", ""), (3, "one", "", "")],
                                  "doc_id long, text string, print string, component string").repartition(4)
    prints = [plain_fingerprint(t) for t in texts]
    rows = fingerprint_links.linked_documents(table, width=3).collect()
    want = [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints)))]
    assert sorted(((-1 if r[0] is None else r[0]), *r[1:]) for r in rows) == sorted([*want, want[3], (-1, *want[6][1:])])
    assert fingerprint_links.linked_documents(table.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("largest_group", [20, 1 << 14])
def test_no_link_is_missed(spark, largest_group):
    draw, prints = random.Random(8), set()
    for _ in range(60):
        middle = draw.getrandbits(64)
        prints |= {middle ^ sum(1 << k for k in draw.sample(range(64), draw.randint(0, 5))) for _ in range(12)}
    crowd = draw.getrandbits(64)  # many close to each other
    prints = sorted(prints | {crowd ^ draw.getrandbits(8) << 20 for _ in range(150)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    found = fingerprint_links.links(spark.createDataFrame([(p,) for p in signed], "print long"), largest_group=largest_group)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in found.collect())
    component = {r.node: r.component for r in connected_components(found).collect()}
    groups = {}
    for p, first in zip(signed, plain_components(prints)):
        groups.setdefault(first, set()).add(component.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_references_tell_all_values_of_a_block_apart():
    values = np.arange(1 << 11, dtype=np.uint64)
    for start in range(0, 64, 10):
        mask = np.uint64((1 << 11) - 1) << np.uint64(start)
        distances = np.bitwise_count(((values[:, None] << np.uint64(start)) ^ fingerprint_links.REFERENCES) & mask)
        assert len(np.unique(distances, axis=0)) == len(np.unique((values << np.uint64(start)) & mask))
