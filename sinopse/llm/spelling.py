"""Spelling variants of words, found through an index of grams of different lengths.

A gram that many words hold says little, so it is extended by a letter until few
hold it. The dictionary of frequent grams decides this, and is all that a task needs
to cut a word into its grams. One edited letter affects the grams that hold it and
leaves the others alone, in both words. So for every place where an edit can fall, a
word is listed under one rare gram that such an edit leaves alone, and near words
meet in that list. Where an edit would leave only frequent grams, their lists are
merged at once: the word is listed under all that is left of it. Lists stay short
that way, and the words that meet in one are compared by edit distance."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.llm.texts import kept, runs, texts_of

#: Latin letters, those with accents included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_TIMES = 3
#: Lengths of grams, and how many words may hold one before it counts as frequent.
SHORTEST, LONGEST = 2, 8
FREQUENT = 50
#: The dictionary's bound: with so many words that more grams were frequent, they count as frequent from a higher number on.
MOST_GRAMS = 1_000_000
_NO_KEY = 1 << 64


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: the runs of at least five Latin letters in the texts, only A-Z lowered,
    that occur three times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(texts_of(batch.column("text")), 4_000_000):
                found = Counter()
                for text in run:
                    found.update(LETTERS.findall(text.lower().decode()))
                words = [word for word in found if len(word) >= LEAST_LETTERS]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_TIMES)


def _marked(word: str) -> str:
    """The word with marks at both ends, which are letters of its grams too."""
    return f"\n{word}\n"


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Grams that many words hold. At each length, the places of all words divided by
    the least number of a frequent gram bound how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                found = Counter()
                for word in map(_marked, batch.column("word").slice(start, 2000).to_pylist()):
                    found.update({word[i : i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(word) - size + 1)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["gram", "n"])

    places = words.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0]
    least = max(FREQUENT, places * (LONGEST - SHORTEST + 1) // MOST_GRAMS)
    found = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") > least)
    return frozenset(found.select("gram").toArrow()["gram"].to_pylist())


def index_keys(word: str, frequent: frozenset[str]) -> set[int]:
    """Keys of the lists that hold a word. Words one edit apart have one in common.

    A gram before the edit lies as far from the start in both words, and one after it as
    far from the end, so a key tells the gram and that distance. Of the rare grams that
    an edit leaves alone, both words take the one with the smallest key."""
    word = _marked(word)
    size, digest = len(word), xxhash.xxh64_intdigest
    before, after = [_NO_KEY] * (size + 1), [_NO_KEY] * (size + 1)
    for start in range(size - 1):
        end = start + SHORTEST
        while (common := word[start:end] in frequent) and end < size and end - start < LONGEST:
            end += 1
        if not common:
            gram = word[start:end].encode()
            before[end] = min(before[end], digest(gram, 2 * start))
            after[start] = digest(gram, 2 * (size - start) + 1)
    for place in range(1, size + 1):  # smallest key of the grams that end by a place, and that start from it on
        before[place] = min(before[place], before[place - 1])
        after[size - place] = min(after[size - place], after[size - place + 1])
    keys, merged = set(), 0
    for place in range(1, size):
        put_in = min(before[place], after[place])
        keys.add(put_in if put_in < _NO_KEY else digest(word.encode()))
        if place < size - 1:
            changed = min(before[place], after[place + 1])
            if changed < _NO_KEY:
                keys.add(changed)
            else:
                if merged < place - 1 or word[place] != word[place - 1]:  # else the same was left one letter before
                    keys.add(digest((word[:place] + word[place + 1 :]).encode()))
                merged = place
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n), word before other, that differ by exactly one
    letter put in, left out or replaced. ``words`` has each word once."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [index_keys(word, frequent.value) for word in batch.column("word").to_pylist()]
            take = pa.array([i for i, some in enumerate(keys) for _ in some], pa.int64())
            key = pa.array([key - (1 << 63) for some in keys for key in some], pa.int64())
            yield pa.RecordBatch.from_arrays([key, batch.column("word").take(take), batch.column("n").take(take)], names=["key", "word", "n"])

    lists = kept(words.select("word", "n").mapInArrow(index, "key long, word string, n long"))
    others = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    return lists.join(others, "key").filter(near).drop("key").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following the forms ends. Each round doubles the steps taken;
    a form is at least twice as frequent as its word, so there are few and no circles."""
    steps = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = kept(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        if steps.filter("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every common word of the texts with the more usual spelling it may stand for.

    Columns: word, form (of the words one edit away the most frequent one, equal ones in
    code-point order, if at least twice as frequent as the word), root (the end of the
    chain of forms; the word itself without one), n, n_near (number of words one edit
    away) and form_n. Null texts hold no words; repeated rows count each."""
    words = kept(word_counts(docs))
    pairs = near_words(words)
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    near = pairs.select(both.alias("x")).select("x.*").groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("own_n"), best.alias("best"))
    usual = -F.col("best.minus") >= 2 * F.col("own_n")
    near = kept(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n")))
    roots = _roots(near.filter("form is not null"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
