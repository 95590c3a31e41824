"""Quality rules for documents: plain counts, and how a public vocabulary takes the text.

Ordinary prose of one language has a steady number of characters per token, few
byte-fallback tokens and a steady token entropy. Markup debris, shouting, word
lists and repetition move at least one of them. Each language's usual values are
measured over its whole share of the corpus; documents far outside are rejected."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import kept, runs, texts_of, tokenizer_file
from sinopse.llm.vocabulary import pieces
from sinopse.session import work_dir

WINDOW = 8
#: Bands of so many languages are sent to all tasks: a few hundred bytes each.
MOST_LANGUAGES = 10_000
#: Random odd factors: equal windows of word numbers, and in practice no others, get equal sums.
_FACTORS = np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "byte_share", "entropy")
#: The least half-width of a band, so that a measure that hardly varies in a language rejects nobody by a hair.
_LEAST_WIDTH = {"chars_per_token": 0.05, "byte_share": 0.1, "entropy": 0.3}


def _repeated(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    number = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.uint64, count=len(words))
    n = len(words) - WINDOW + 1
    sums = sum(ids[k : k + n] * _FACTORS[k] for k in range(WINDOW))
    _, which, times = np.unique(sums, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        _repeated(words),
    )


def measures(model: bytes):
    """A column function: text to a struct of the counts and the vocabulary's measures.

    byte_share leaves out white space that has no piece of its own (line ends,
    tabs). The measures of a text without tokens are null."""
    schema = ", ".join([*(f"{name} long" for name in _COUNTS), *(f"{name} double" for name in _MEASURES)])

    @F.arrow_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def measure(text: pa.Array) -> pa.Array:
        vocabulary = pieces(model)
        size = len(vocabulary.pieces)
        spaces = {f"<0x{code:02X}>" for code in (9, 10, 11, 12, 13, 32)}
        raw = np.array([vocabulary.processor.is_byte(i) and p not in spaces for i, p in enumerate(vocabulary.pieces)])
        counts, shares = [], []
        for run in runs(texts_of(text)):
            for one, ids in zip(run, vocabulary.encode(run)):
                counts.append(_counts(one))
                if not len(ids):
                    shares.append((None, None, None))
                    continue
                times = np.bincount(ids, minlength=size)
                some = times[times > 0] / len(ids)
                shares.append((counts[-1][1] / len(ids), float(times[raw].sum() / len(ids)), float(-(some * np.log2(some)).sum())))
        arrays = [pa.array(column, pa.int64()) for column in zip(*counts)] + [pa.array(column, pa.float64()) for column in zip(*shares)]
        return pa.StructArray.from_arrays(arrays, names=[*_COUNTS, *_MEASURES]) if counts else pa.array([], type=pa.struct([*((n, pa.int64()) for n in _COUNTS), *((n, pa.float64()) for n in _MEASURES)]))

    return measure.asNondeterministic()  # else Spark may run it again for each use of its result


def measured(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the counts and measures of each text in a struct ``quality``, and base_failed."""
    n = F.col("quality.n_words")
    failed = (n < 20) | (100 * F.col("quality.n_repeat_words") > 30 * n)
    return docs.withColumn("quality", measures(model)("text")).withColumn("base_failed", failed)


def fit_bands(rows: DataFrame) -> DataFrame:
    """Middle and spread of each measure per language, over all measured rows
    that pass the plain counts. One row per language; a null language is one too."""
    aggregates = []
    for name in _MEASURES:
        low, middle, high = (F.percentile_approx(f"quality.{name}", share, 10_000) for share in (0.25, 0.5, 0.75))
        aggregates += [middle.alias(f"{name}_middle"), ((high - low) / 1.349).alias(f"{name}_spread")]
    return rows.filter("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(*aggregates)


def judged(rows: DataFrame, bands: DataFrame, spreads: float = 4.0, settled_words: int = 100) -> DataFrame:
    """``rows`` with ``kept``: false where the plain counts fail, or where a measure
    lies more than ``spreads`` spreads from the middle of the row's language.

    A short text varies more, so its bands are wider: by half again or so at
    ``settled_words`` words. A row whose language has no band is kept."""
    slack = F.sqrt(1 + F.lit(float(settled_words)) / F.greatest(F.col("quality.n_words"), F.lit(1)))
    inside = F.lit(True)
    for name in _MEASURES:
        width = F.greatest(spreads * F.col(f"{name}_spread"), F.lit(_LEAST_WIDTH[name])) * slack
        inside &= F.coalesce(F.abs(F.col(f"quality.{name}") - F.col(f"{name}_middle")) <= width, F.lit(True))
    joined = rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & inside).drop(*bands.columns)


def keep_readable(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only.

    Null and empty texts fail (no words). Texts are measured once and written with
    the result, as measuring costs far more than a write and a read."""
    rows = measured(docs.select("lang", "text", F.struct(*docs.columns).alias("document")), model).drop("text")
    path = work_dir(docs.sparkSession, "llm", "measured")
    rows.write.parquet(path)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
    bands = kept(fit_bands(rows))
    if bands.count() <= MOST_LANGUAGES:  # else the texts would be dealt by language, to a few tasks
        bands = F.broadcast(bands)
    return judged(rows, bands).filter("kept").select("document.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, measures and verdict for every row of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = kept(measured(docs, tokenizer_file("piece_bpe_32k.model")).drop("text"))
    return judged(rows, fit_bands(rows)).select("doc_id", "quality.*", "base_failed", "kept")
