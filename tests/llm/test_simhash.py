import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sinopse.llm import simhash
from sinopse.llm.components import connected_components


def _fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints: list[int]) -> list[int]:
    """Brute force: smallest position reachable over pairs of at most three differing bits."""
    label = list(range(len(prints)))
    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return [root(i) for i in range(len(prints))]


def test_fingerprints_and_components_match_brute_force(documents, odd_texts):
    for docs in (documents.filter("length(text) < 4000"), odd_texts.filter("doc_id != 4")):
        rows = sorted(docs.select("doc_id", "text").collect())
        prints = [_fingerprint(r.text) for r in rows]
        expected = {r.doc_id: (p, rows[c].doc_id) for r, p, c in zip(rows, prints, _components(prints))}
        found = simhash.near_duplicates(docs).collect()
        assert {r.doc_id: (r.print % 2**64, r.component_id) for r in found} == expected
        assert len(found) == len(rows)


def test_rows_without_id_and_repeats_come_back(odd_texts):
    found = simhash.near_duplicates(odd_texts)
    assert found.count() == odd_texts.count()
    assert Counter(r.doc_id for r in found.collect())[4] == 2
    assert simhash.near_duplicates(odd_texts.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2048, 40])
def test_crowds_of_near_fingerprints(spark, monkeypatch, most):
    """Made-up crowds: many fingerprints within a few bits, also where tries must be split."""
    monkeypatch.setattr(simhash, "MOST_IN_TRIE", most)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:3]:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(200)}
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, simhash._signed(p)) for i, p in enumerate(prints)], "node long, print long")
    found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(nodes)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == _components(prints)


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: 0 for i in range(1, 300)}
