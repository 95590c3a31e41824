"""How likely texts are under a unigram model over words and subword pieces.

A text's probability is the product over its words, each summed over all ways to
cut it into pieces of a public vocabulary. A word seen in the training share of
the corpus is also an arc of its own across the whole lattice, weighted by its
count; what absolute discounting takes from the counts goes to the cuts into
pieces. Each different word of the corpus is summed once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.lattice import Lattice
from sinopse.llm.texts import id_remainder, kept, once_per_stage, runs, texts_of, tokenizer_file
from sinopse.llm.vocabulary import pieces

#: The commonest words are sent to all tasks; others meet their statistics in a join.
COMMON_WORDS = 100_000
#: Taken from every count for the words' cuts into pieces.
DISCOUNT = 0.5


class PieceModel:
    """Natural logarithms of the piece probabilities, and the forward recursion over them."""

    def __init__(self, model: bytes, logs: bytes) -> None:
        vocabulary = pieces(model)
        library, scores = vocabulary.processor, np.frombuffer(logs)
        self.stop = scores[-1]
        self.bytes = {int(p[3:5], 16): scores[i] for i, p in enumerate(vocabulary.pieces) if library.is_byte(i)}
        normal = [(p, scores[i], i) for i, p in enumerate(vocabulary.pieces) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.lattice = Lattice(normal, (scores.min(), -1))

    def word(self, word: bytes) -> float:
        """Logarithm of the word's probability, all cuts into pieces summed."""
        total = self.stop
        for part, known in self.lattice.parts("▁" + word.decode().replace("▁", " ")):
            total += self._all_cuts(part) if known else sum(self.bytes.get(code, -25.0) for code in part.encode())
        return total

    def _all_cuts(self, text: str) -> float:
        """Forward recursion in log space; only the last few boundaries are held."""
        held = [-math.inf] * (self.lattice.longest + 1)
        size, reached = len(held), -1
        held[0] = 0.0
        for end, (length, score, _) in self.lattice.automaton.iter(text):
            at, new = (end + 1) % size, held[(end + 1 - length) % size] + score
            if end != reached:
                reached = end
                held[at] = new
            else:
                old = held[at]
                held[at] = old + math.log1p(math.exp(new - old)) if old > new else new + math.log1p(math.exp(old - new))
        return held[len(text) % size]


@once_per_stage
def piece_model(model: bytes, logs: bytes) -> PieceModel:
    """One model for all tasks of a stage in a worker process."""
    return PieceModel(model, logs)


def _word_counts(docs: DataFrame) -> DataFrame:
    """Every different word: its number in training documents, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out, texts = batch.column("held_out").to_pylist(), texts_of(batch.column("text"))
            learned, other = Counter(), Counter()
            for out, text in zip(held_out, texts):
                (other if out else learned).update(text.lower().split())
            words = list(learned.keys() | other.keys())
            trained = [learned[word] for word in words]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(trained, pa.int64()), pa.array([n + other[w] for w, n in zip(words, trained)], pa.int64())], names=["word", "c", "times"])

    counted = docs.select("held_out", "text").mapInArrow(count, "word binary, c long, times long")
    return counted.groupBy("word").agg(F.sum("c").alias("c"), F.sum("times").alias("times"))


def _piece_logs(words: DataFrame, model: bytes) -> bytes:
    """Log probability of each piece, and last of a word's end, from the pieces of
    the different training words.

    Pieces that begin with a space mark share one distribution, as each word has
    one of them first; the others share one with the word's end. Half a count is
    added to each, so none is impossible."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        total = np.zeros(len(vocabulary.pieces), dtype=np.int64)
        for batch in batches:
            for run in runs(texts_of(batch.column("word"))):
                for ids in vocabulary.encode_words([word.decode() for word in run]):
                    total[ids] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], names=["piece", "n"])

    found = words.filter("c > 0").select("word").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    names = pieces(model).pieces
    counts = np.full(len(names) + 1, 0.5)  # one row for each piece at most came back
    np.add.at(counts, found["piece"].to_numpy(), found["n"].to_numpy())
    first = np.array([name[0] == "▁" for name in names] + [False])
    counts[-1] = counts[first].sum()
    return np.log(counts / np.where(first, counts[first].sum(), counts[~first].sum())).tobytes()


def _common(words: DataFrame) -> DataFrame:
    """The words above a frequency that COMMON_WORDS of them reach at most.

    The frequency is read from a histogram of a few hundred steps, so no task
    sorts or gathers the words."""
    step = F.floor(8 * F.log2("times"))
    least, held = None, 0
    for at, n in sorted(words.groupBy(step).agg(F.count("*")).collect(), reverse=True):
        if (held := held + n) > COMMON_WORDS:
            break
        least = at
    return words.filter(step >= least if least is not None else F.lit(False))


def score_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Word statistics and log10 probability of every text of ``docs``.

    ``docs`` has doc_id, text and held_out; the model learns from rows where
    held_out is false. Words are parted by ASCII white space and A-Z is lowered;
    each text has one end token besides its words. Besides the ids the result has
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (a
    smoothed word model) and score. A null text counts as empty; repeated rows
    are scored one by one; without training rows all counts are zero and pieces
    are equally likely."""
    docs = docs.select("doc_id", "held_out", "text")
    ends = docs.filter("not held_out").count()
    words = kept(_word_counts(docs))
    seen, different = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n, v = seen + ends, different + (ends > 0)
    logs = _piece_logs(words, model)
    spare = DISCOUNT * v / n if n else 1.0

    @F.arrow_udf("double")
    def word_score(word: pa.Array, c: pa.Array) -> pa.Array:
        one = piece_model(model, logs)
        cuts = np.array([one.word(x) for x in texts_of(word)]) + math.log(spare)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(c.to_numpy() - DISCOUNT, 0) / max(n, 1))
        return pa.array(np.logaddexp(whole, cuts) / math.log(10), pa.float64())

    words = kept(words.select("word", "c", "times", word_score("word", "c").alias("score")))
    top = _common(words).toArrow()
    common = {word: (c, math.log10(c + 0.5), score) for word, c, score in zip(top["word"].to_pylist(), top["c"].to_pylist(), top["score"].to_pylist())}
    floor = math.log10(n + 0.5 * (v + 1))
    own_end = (ends > 0, math.log10(ends + 0.5) - floor, math.log10((ends - DISCOUNT) / n) if ends else 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sums over its common words, and one for
        each of its rarer words. A document's own row has a key with a space,
        which no word has, so these rows spread like words."""
        from pyspark import TaskContext

        row, lookup = TaskContext.get().partitionId() << 33, shared.value
        for batch in batches:
            ids, out = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
            at = 0
            for run in runs(texts_of(batch.column("text"))):
                rows = []
                for text in run:
                    times = Counter(text.lower().split())
                    tokens, known, base, score = 1 + times.total(), *own_end
                    for word, tf in times.items():
                        if (hit := lookup.get(word)) is None:
                            rows.append((row, word, tf, None, None, None, None, None, None))
                        else:
                            known += tf * (hit[0] > 0)
                            base += tf * (hit[1] - floor)
                            score += tf * hit[2]
                    rows.append((row, b" %d" % row, 0, ids[at], out[at], tokens, int(known), base, score))
                    row, at = row + 1, at + 1
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), fields)], schema=fields)

    fields = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("tf", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("own", pa.float64())])
    parts = docs.mapInArrow(split, "row long, word binary, tf int, doc_id long, held_out boolean, n_tokens long, n_known long, base double, own double")
    joined = parts.join(words.select("word", "c", "score"), "word", "left")
    base = F.coalesce("base", F.col("tf") * (F.log10(F.col("c") + 0.5) - floor))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.bool_or("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("c") > 0, F.col("tf")), F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        F.sum(base).alias("base_score"),
        F.sum(F.coalesce("own", F.col("tf") * F.col("score"))).alias("score"),
    ).drop("row")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text of the table ``documents``, learned from four
    fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", id_remainder("doc_id", 5) == 1)
    return score_texts(docs, tokenizer_file("piece_bpe_32k.model"))
