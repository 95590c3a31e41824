from collections import defaultdict

import numpy as np
import tokenizers

from sinopse.llm import vocabulary
from sinopse.llm.packing import pack, pack_shard


def _check(pieces, documents, window):
    """Every id once, in order, in gapless sequences that are full or a power of two long."""
    parts, sequences = defaultdict(list), defaultdict(list)
    for document, start, ids, sequence, offset in pieces:
        parts[document].append((start, ids))
        sequences[sequence].append((offset, len(ids)))
    assert {d: [i for _, ids in sorted(x) for i in ids] for d, x in parts.items()} == documents
    assert all(start == sum(len(ids) for s, ids in x if s < start) for x in parts.values() for start, _ in x)
    for x in sequences.values():
        x.sort()
        assert all(offset == sum(n for _, n in x[:i]) for i, (offset, _) in enumerate(x))
        total = sum(n for _, n in x)
        assert total == window or total < window and total & (total - 1) == 0
    return sequences


def test_ids_are_those_of_the_library(documents, odd_texts, word_definition):
    library = tokenizers.Tokenizer.from_buffer(word_definition)
    for docs in (documents, odd_texts.filter("doc_id != 4")):
        expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
        rows = pack(docs, word_definition, window=256, shard_tokens=20_000).collect()
        _check([(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.sequence_id, r.offset) for r in rows], expected, 256)
        assert all(r.doc_tokens == len(expected[r.doc_id]) for r in rows)
    assert pack(odd_texts.limit(0), word_definition).collect() == []


def test_ids_of_odd_texts_are_those_of_the_library(word_definition, monkeypatch):
    """Made-up scraps in any order, with a memory that is soon full."""
    monkeypatch.setattr(vocabulary, "MOST_PARTS", 20)
    latin = [chr(code) for code in range(1, 256)] + ["'s", "'re", "'ve", "'ll", "'street", "'l", "'r", "'", "''d", "don't", "I'M", "12", "x" * 70, "word", "ação", " ", " ", "\n", "<|", "\r\n"]
    library, own = tokenizers.Tokenizer.from_buffer(word_definition), vocabulary.WordVocabulary(word_definition)
    rng = np.random.default_rng(6)
    for scraps in (latin, [*latin, "“", "日本", "<|endoftext|>", "e\u0301"]):
        for _ in range(20):
            texts = ["", *("".join(rng.choice(scraps, rng.integers(0, 40))) for _ in range(50)), "'", "a'", "'s", ""]
            expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
            assert [ids.tolist() for ids in own.encode([text.encode() for text in texts])] == expected
    assert own.encode([]) == [] and len(own.parts.hashes) < 400


def test_related_documents_share_windows():
    """Made-up documents on ten topics, each with words of its own."""
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 10, 400)
    documents = [np.concatenate((rng.integers(0, 50, 20), 50 + topic * 30 + rng.integers(0, 30, 15))).astype(np.uint32) for topic in topics]
    counts = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=350)
    pieces = list(pack_shard(documents, np.log1p((400.5 - counts) / (counts + 0.5)), 256))
    together = defaultdict(list)
    for piece in pieces:
        together[piece.sequence].append(topics[piece.document])
    same = np.mean([np.mean(np.array(x) == np.bincount(x).argmax()) for x in together.values()])
    assert same > 0.7
    _check([(p.document, p.start, documents[p.document][p.start : p.start + p.length].tolist(), p.sequence, p.offset) for p in pieces], {i: d.tolist() for i, d in enumerate(documents)}, 256)


def test_related_documents_meet_from_anywhere_in_the_input(spark, word_definition):
    """Made-up texts, each with a near copy half the input away."""
    rng = np.random.default_rng(3)
    stock = sorted({w for w in tokenizers.Tokenizer.from_buffer(word_definition).get_vocab() if w.isalpha() and w.islower() and len(w) > 4})
    texts = [" ".join(rng.choice(stock[:600], 40)) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(texts + [text + " again" for text in texts])]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), word_definition, window=256, shard_tokens=3_000).collect()
    windows = defaultdict(set)
    for piece in pieces:
        windows[piece.doc_id].add(piece.sequence_id)
    assert np.mean([bool(windows[i] & windows[i + 300]) for i in range(300)]) > 0.7


def test_short_related_documents_fill_the_window():
    """Made-up documents of ten ids on four topics in turn; a window holds a hundred of them."""
    rng = np.random.default_rng(1)
    documents = [(i % 4 * 12 + rng.permutation(12)[:10]).astype(np.uint32) for i in range(800)]
    together = defaultdict(list)
    for piece in pack_shard(documents, np.ones(48), 1000):
        together[piece.sequence].append(piece.document % 4)
    assert np.mean([np.mean(np.array(x) == np.bincount(x).argmax()) for x in together.values()]) > 0.9
