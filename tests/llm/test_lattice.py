import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from sinopse.llm import lattice


def _unigram(model: bytes) -> bytes:
    """The same pieces as a unigram model. The library adds scores as 32-bit
    floats, which one score of -1e9 would make too coarse to compare."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -40_000.0)
    return proto.SerializeToString()


def test_ids_equal_the_library_and_decode(documents, odd_texts, piece_model):
    model = _unigram(piece_model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents.filter("length(text) < 3000")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in lattice.encode_pieces(docs, piece_model).collect():
        assert row.same_text and row.n_tokens == len(row.ids)
        line = texts[row.doc_id].split("\n")[0]
        assert lattice.best_pieces(model).encode([line.encode()])[0].tolist() == library.encode(line)
    same = {r.doc_id: r.same_text for r in lattice.encode_pieces(odd_texts.filter("doc_id is not null"), piece_model).collect()}
    assert [i for i, ok in same.items() if not ok] == [13]
    assert lattice.encode_pieces(odd_texts.limit(0), piece_model).collect() == []
    back = lattice.encode_pieces(docs, piece_model).select("doc_id", lattice.decoder(piece_model)("ids").alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: text or "" for i, text in texts.items()}


def test_commits_do_not_change_the_path(piece_model, monkeypatch):
    best = lattice.best_pieces(piece_model).lattice
    text = "▁" + "thereinafterward" * 400
    whole = list(best.best_path(text))
    for every in (1, 7, 10**9):
        monkeypatch.setattr(lattice, "LOOK_EVERY", every)
        assert list(best.best_path(text)) == whole


def test_short_words_take_the_same_path_as_long_ones(piece_model, documents):
    """Words encoded together in arrays, and each by the path that holds a window of its lattice."""
    encoder = lattice.best_pieces(piece_model)
    words = sorted({word for r in documents.limit(60).collect() for word in (r.text or "").split()} | {"", "a  b", "日本x語", "🙂🙂", "é\x01", "ab" * 23, "ab" * 24, "ab" * 400})
    for word, ids in zip(words, encoder.encode_words(words)):
        parts = encoder.lattice.parts("▁" + word.replace(" ", "▁")) if word else ()
        assert ids == [i for part, known in parts for i in (encoder.lattice.best_path(part) if known else encoder._spelled(part))]
