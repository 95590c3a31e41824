from collections import Counter

from sinopse.llm import fertility


def _expected(text: str | None) -> tuple:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(documents, odd_texts, piece_model):
    for docs in (documents, odd_texts):
        for row in fertility.measured(docs, piece_model).collect():
            expected = _expected(row.text)
            assert tuple(row.quality)[:5] == expected
            assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_odd_prose_is_rejected_and_ordinary_prose_kept(spark, documents, piece_model):
    """Made-up debris beside the table's ordinary documents."""
    plain = documents.filter("lang = 'en' and not text rlike '[%&*#$|]{1}|!!'")
    debris = spark.createDataFrame([(-1, "THE!! ERTION!! SHOUTS!! AND!! " * 5 + " ".join(f"WORD{i}!!" for i in range(300)), "en"),
                                    (-2, " ".join(chr(0x1400 + i % 500) * 3 for i in range(400)), "en")], "doc_id long, text string, lang string")
    docs = plain.select("doc_id", "text", "lang").union(debris)
    left = {r.doc_id for r in fertility.keep_readable(docs, piece_model).collect()}
    assert not left & {-1, -2}
    passed = {r.doc_id for r in fertility.measured(plain, piece_model).filter("not base_failed").collect()}
    assert len(left) > 0.95 * len(passed)


def test_odd_rows(odd_texts, piece_model):
    assert fertility.keep_readable(odd_texts, piece_model).columns == odd_texts.columns
    assert fertility.keep_readable(odd_texts.limit(0), piece_model).count() == 0


def test_columns_with_the_names_of_measures_stay(documents, piece_model):
    docs = documents.selectExpr("*", "1 as quality", "2 as kept", "3 as base_failed", "4 as band_lang", "5 as document")
    left = fertility.keep_readable(docs, piece_model)
    assert left.schema.names == docs.schema.names
    assert {tuple(row)[-5:] for row in left.collect()} == {(1, 2, 3, 4, 5)}
