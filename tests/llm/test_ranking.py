import math
import random
import re
from collections import Counter

import pytest

from sinopse.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def _expected(docs, items, k):
    """Brute force: every item against every document."""
    found = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, x in found if x), sum(x.total() for _, x in found)
    df = Counter(term for _, x in found for term in x)
    for item_id, text in items:
        scores = []
        for doc_id, times in found:
            length = 50 + 50 * times.total() * n_docs // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(_terms(text)) & times.keys()}
            score = sum(w * (10**9 * times[t] // (1000 * times[t] + 20 * length)) for t, w in weight.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("sizes", ({}, {"block": 16, "bundle": 4}, {"block": 50, "most_terms": 40}))
def test_ranks_match_brute_force(spark, sizes):
    """Made-up texts of rare and very common words, with ties, nulls and repeated rows."""
    rng = random.Random(7)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 400}" + rng.choice(("", "é", "É", " 9"))
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(300)]
    docs += [(900 + i, docs[5][1].upper()) for i in range(4)] + [docs[7], docs[7], (None, docs[8][1]), (990, None), (991, ""), (992, "?! \n"), (993, "w1 " * 50_000)]
    items = [(i, ", ".join(word() for _ in range(12))) for i in range(12)] + [(3, "W1-w2"), (3, "W1-w2"), (50, None), (51, ""), (52, "unknown"), (None, docs[9][1])]
    found = ranking.best_documents(spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, item_id int"), spark.createDataFrame([(*x, "") for x in items], "item_id long, text string, doc_id string"), 9, **sizes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(docs, items, 9), key=str)


def test_empty_tables(spark, odd_texts):
    items = odd_texts.selectExpr("doc_id as item_id", "text")
    assert ranking.best_documents(odd_texts.limit(0), items).collect() == []
    assert ranking.best_documents(odd_texts, items.limit(0)).collect() == []
    docs, asked = ([(r.doc_id, r.text) for r in odd_texts.collect()] for _ in range(2))
    assert sorted(map(tuple, ranking.best_documents(odd_texts, items).collect()), key=str) == sorted(_expected(docs, asked, 50), key=str)
