import random

import pyarrow as pa
import pytest

from sinopse.llm import lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(rows):
    """Brute force: every line against all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        left = []
        for line in text.split("\n"):
            words = lines.line_words(line.encode())
            repeated = len(words) >= 3 and any(
                words == other or abs(len(words) - len(other)) <= (most := lines.edits_allowed(min(len(words), len(other)))) and _distance(words, other) <= most for other in seen)
            if len(words) >= 3:
                seen.append(words)
            if not repeated:
                left.append(line)
        lost = len(left) < len(text.split("\n"))
        out[doc_id] = "" if lost and all(len(lines.line_words(x.encode())) < 3 for x in left) else "\n".join(left)
    return out


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choice(([], ["new"], [rng.choice("xyz") * 4]))
    return " ".join(words).capitalize() + "."


def test_texts_match_brute_force(spark):
    """Made-up lines with words put in, left out, replaced and moved."""
    rng = random.Random(2)
    stock = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(n)] for n in (3, 5, 8, 9, 10, 11, 12, 20, 21, 40) for _ in range(6)]
    rows = [(i, "\n".join(_edited(rng, rng.choice(stock), rng.choice((0, 0, 1, 1, 2))) for _ in range(4)) + "\n\nOk then") for i in range(150)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == _expected(rows)


def test_long_lines_may_differ_in_more_words(spark):
    """Made-up long lines, each edited from one source up to just below and above what is allowed."""
    rng = random.Random(3)
    rows, source = [], {}
    for n in (51, 52, 53, 54, 71, 72, 90, 150, 300):
        words = [f"{rng.randrange(10**6)}" for _ in range(n)]
        for edits in (0, *range(max(1, n // 18 - 3), n // 18 + 3)):
            rows.append((len(rows), _edited(rng, words, edits)))
    expected = _expected(rows)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected and 20 < sum(not text for text in expected.values()) < len(rows) - 12


def test_long_lines_near_a_later_one_with_the_same_phrase(spark):
    """Made-up lines that share a long phrase with an earlier, different line, and are near each other only."""
    rng = random.Random(4)
    words = [[f"{rng.randrange(10**6)}" for _ in range(n)] for n in (40, *[45] * 12)]
    stock = [words[0] + own for own in words[1:]]
    rows = [(i, _edited(rng, rng.choice(stock), rng.choice((1, 2, 4)))) for i in range(80)] + [(80 + i, " ".join(["to", "be"] * n)) for i, n in enumerate((30, 31, 40, 41, 60))]
    expected = _expected(rows)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected and 20 < sum(not text for text in expected.values()) < 75


@pytest.mark.parametrize("seed", range(3))
def test_edit_distance_is_exact(seed):
    rng = random.Random(seed)
    for _ in range(300):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(9))] for _ in range(2))
        for most in range(5):
            assert lines.within_edits(a, b, most) == (_distance(a, b) <= most)


def test_lines_are_taken_apart_alike():
    texts = ["A b,  c\n\n -- x\n", "", "É é\r\nB\x0bc", "\n\n", "end."]
    found = lines.Lines(pa.array(texts))
    expected = [(i, j, len(lines.line_words(line.encode()))) for i, text in enumerate(texts) for j, line in enumerate(text.split("\n"))]
    assert list(zip(found.text.tolist(), found.number.tolist(), found.size.tolist())) == expected


def test_repeated_and_missing_ids(spark):
    """Only the line that is repeated goes, whichever rows share an id."""
    common = "a line that is repeated in many documents"
    near = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, f"first\n{common}"), (1, f"another thing altogether\nunique line here\n{common}"), (None, f"no id one here\nsecond line of it\n{near}"),
            (None, f"no id two here\n{common}\nand its own end"), (7, near.replace("six", "6")), (8, f"x y z\n{near}"), (8, f"x y z\n{near}")]
    found = sorted((r.doc_id or 0, r.text) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == sorted([(0, f"no id one here\nsecond line of it\n{near}"), (0, f"no id two here\n{common}\nand its own end"), (1, ""),
                            (1, "another thing altogether\nunique line here"), (7, ""), (8, "x y z"), (8, "x y z")])


def test_odd_rows(documents, odd_texts):
    found = lines.drop_repeated_lines(odd_texts)
    assert found.columns == odd_texts.columns and found.count() == odd_texts.count()
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] is None and texts[10] == "" and texts[9].startswith("the same words")
    assert lines.drop_repeated_lines(odd_texts.limit(0)).collect() == []
    assert lines.drop_repeated_lines(documents).count() == documents.count()


def test_words_of_lines_are_told_apart_like_one_by_one():
    # Made-up scraps: marks, odd spaces, long words and letters of several bytes.
    scraps = [" ", "\n", "a", "B", "b.", "'", "don't", "--", "é", "ção", "\t", "\r", "x" * 70, "\x00", "...", "longerword12345678", "\x0b", "\x1c", " ", "日本"]
    dice = random.Random(1)
    texts = ["", "\n", "a", "", "b", "a\n", "-", "a-", *("".join(dice.choices(scraps, k=dice.randrange(30))) for _ in range(500)), ""]
    found = lines.Lines(pa.array(texts))
    expected = [(i, n, lines.line_words(line)) for i, text in enumerate(texts) for n, line in enumerate(text.encode().split(b"\n"))]
    assert list(zip(found.text.tolist(), found.number.tolist(), found.size.tolist())) == [(i, n, len(words)) for i, n, words in expected]
    hashes = {}
    for word, own in zip([word for *_, words in expected for word in words], found.words.tolist(), strict=True):
        assert hashes.setdefault(word, own) == own
    assert len(set(hashes.values())) == len(hashes)
