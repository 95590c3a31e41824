import random
from collections import Counter

import pytest

from sinopse.llm import spelling


def _distance_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[same + i :] == b[same + j :] for i, j in ((1, 1), (0, 1), (1, 0)))


def _expected(texts):
    """Brute force: every word against all others."""
    found = Counter(word for text in texts if text for word in spelling.LETTERS.findall(text.encode().lower().decode()))
    n = {word: times for word, times in found.items() if len(word) >= 5 and times >= 3}
    near = {word: [other for other in n if _distance_one(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("frequent", (0, 3, 50))
def test_variants_match_brute_force(spark, monkeypatch, frequent):
    """Made-up words of few letters, so that many are near and many grams are frequent."""
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(frequent)
    stock = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 11))) for letters in ("ab", "abcé", "abcdefÿ") for _ in range(120)]
    texts = [" ".join(rng.choice((stock, stock[:20]))[rng.randrange(20)].title() if rng.random() < 0.2 else rng.choice(stock) for _ in range(60)) for _ in range(40)]
    texts += [None, "", "12 34", ("aaaaaaa " * 9 + "a" * 3000 + " ") * 3, "hahahahaha hahahahahah " * 4]
    found = spelling.spelling_variants(spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(texts)


def test_odd_rows(spark, odd_texts):
    texts = [r.text for r in odd_texts.collect()]
    assert {tuple(r) for r in spelling.spelling_variants(odd_texts).collect()} == _expected(texts)
    assert spelling.spelling_variants(odd_texts.limit(0)).collect() == []
