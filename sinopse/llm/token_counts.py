"""Token counts by a whole-token shortcut.

Most words of a text are vocabulary entries that encode alone as one token. The
set of those is proved once, by the tokenizer itself, before the job starts. A
text's words are then looked up: members count one each, and only the rest goes
through the merge rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import runs, texts_of, tokenizer_file
from sinopse.llm.vocabulary import PieceVocabulary, WordMemory, pieces


def whole_tokens(model: bytes) -> frozenset[bytes]:
    """Vocabulary strings that, standing as a word of their own, are one token."""
    vocabulary = PieceVocabulary(model)
    words = sorted({piece[1:] for piece in vocabulary.pieces if piece[0] == "▁" and "▁" not in piece[1:]} - {""})
    return frozenset(word.encode() for word, ids in zip(words, vocabulary.encode_words(words)) if len(ids) == 1)


def token_counter(model: bytes):
    """A column function: text to its number of tokens."""
    single = whole_tokens(model)

    def merge(words: list[bytes]) -> Iterator[tuple[bytes, int]]:
        return zip(words, map(len, pieces(model).encode_words([word.decode() for word in words])))

    merged = WordMemory(merge)

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        split_words, counts = pieces(model).split, []
        for run in runs(texts_of(text)):
            split = [split_words(text) for text in run]
            rest = [[word for word in words if word not in single] for words in split]
            known = merged.holding(set().union(*rest))
            counts += [len(a) - len(b) + sum(map(known.__getitem__, b)) for a, b in zip(split, rest)]
        return pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs``.

    The counts are those of the SentencePiece library for the whole text,
    without begin or end tokens. A null text counts as empty (0 tokens); null
    ids and repeated rows come back as they are; other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counter(model)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the table ``documents`` under the 32k piece vocabulary."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
