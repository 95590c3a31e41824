import sentencepiece

from sinopse.llm.token_counts import count_tokens, whole_tokens


def test_counts_equal_the_library(documents, odd_texts, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    for docs in (documents.filter("length(text) < 20000"), odd_texts):
        texts = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect())
        found = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, piece_model).collect())
        assert found == sorted((none, i, len(t.encode()), len(library.encode(t))) for none, i, t in texts)


def test_over_limit_and_empty_table(odd_texts, piece_model):
    rows = count_tokens(odd_texts, piece_model, limit=1000)
    assert {r.doc_id for r in rows.filter("over_limit").collect()} == {11, 12}
    assert count_tokens(odd_texts.limit(0), piece_model).collect() == []


def test_whole_tokens_are_single(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    words = whole_tokens(piece_model)
    assert len(words) > 10_000
    assert all(len(library.encode(w.decode())) == 1 for w in list(words)[:500])
