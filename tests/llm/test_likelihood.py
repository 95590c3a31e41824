import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sinopse.llm import likelihood
from sinopse.llm.texts import id_remainder


def _folds(docs):
    return docs.withColumn("held_out", id_remainder("doc_id", 5) == 1)


@pytest.mark.parametrize("common", [100_000, 3])
def test_counts_and_base_match_brute_force(documents, odd_texts, piece_model, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common)
    for docs in (_folds(documents.filter("length(text) < 3000")), _folds(odd_texts.filter("doc_id != 4"))):
        rows = [(r.doc_id, r.held_out, [*(r.text or "").encode().lower().split(), None]) for r in docs.collect()]
        counts = Counter(t for _, out, tokens in rows if not out for t in tokens)
        n, v = counts.total(), len(counts)
        found = {r.doc_id: r for r in likelihood.score_texts(docs, piece_model).collect()}
        assert len(found) == len(rows)
        for doc_id, out, tokens in rows:
            r = found[doc_id]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(tokens), sum(counts[t] > 0 for t in tokens), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
            assert r.score < 0


def test_all_cuts_are_summed(piece_model):
    """Against a sum over every cut of a few short words."""
    import numpy as np

    from sinopse.llm.vocabulary import pieces

    names = pieces(piece_model).pieces
    logs = np.log(np.random.default_rng(3).dirichlet(np.ones(len(names) + 1)))
    score = dict(zip(names, logs))
    def total(text):
        return 1.0 if not text else sum(math.exp(score[text[:k]]) * total(text[k:]) for k in range(1, len(text) + 1) if text[:k] in score)
    model = likelihood.PieceModel(piece_model, logs.tobytes())
    for word in ("the", "thereof", "ing.", "été"):
        assert math.isclose(math.exp(model.word(word.encode())), total("▁" + word) * math.exp(logs[-1]), rel_tol=1e-9)
    assert math.isclose(model.word("ꙮ".encode()), logs[-1] + score["▁"] + sum(score[f"<0x{b:02X}>"] for b in "ꙮ".encode()))


def test_real_texts_score_above_scrambled_ones(documents, odd_texts, piece_model):
    docs = _folds(documents).select("doc_id", "text", "held_out")
    scrambled = docs.filter("held_out").select(-F.col("doc_id") - 1, F.reverse("text"), "held_out")
    found = {r.doc_id: r.score for r in likelihood.score_texts(docs.union(scrambled), piece_model).filter("held_out").collect()}
    assert all(math.isfinite(score) for score in found.values())
    real = [i for i in found if i >= 0]
    assert sum(found[i] > found[-i - 1] for i in real) > 0.95 * len(real)
    assert likelihood.score_texts(_folds(odd_texts.limit(0)), piece_model).count() == 0
