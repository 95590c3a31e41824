"""Training sequences of related documents, packed by lexical retrieval.

Documents are tokenized once and kept as token ids. They are sorted by their rarest
terms first, so that related ones come into the same shard wherever they lie in the
input. Each task packs shards: a BM25 inverted index over a shard's documents answers, for the document
that opens a sequence, which unused ones are nearest in words. These fill the
window; the last is cut where the window ends, and its rest opens the next one.
Document frequencies are those of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import runs, texts_of, tokenizer_file
from sinopse.llm.vocabulary import words
from sinopse.session import work_dir

#: BM25's usual saturation and length weights, and the terms of a document that ask for neighbours.
K1, B = 1.2, 0.75
QUERY_TERMS = 24
NEIGHBOURS = 32
#: Documents are sorted by terms that so many share, or a fiftieth of a smaller corpus:
#: with rarer ones, a shard would hold many small groups that have nothing in common.
LEAST_SHARED = 200


class Piece(NamedTuple):
    """A run of one document's ids in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


class Index:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray) -> None:
        n = len(documents)
        lengths = np.array([len(ids) for ids in documents])
        pairs, times = np.unique(np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), lengths), return_counts=True)
        terms, self.documents = pairs // n, pairs % n
        self.starts = np.searchsorted(terms, np.arange(len(rarity) + 1))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = (rarity[terms] * times * (K1 + 1) / (times + norm[self.documents])).astype(np.float32)
        self.rarity, self.n = rarity, n

    def nearest(self, ids: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share the rarest terms of ``ids``, best first."""
        terms = np.unique(ids)
        terms = terms[self.starts[terms + 1] - self.starts[terms] > 1]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.rarity[terms], QUERY_TERMS)[:QUERY_TERMS]]
        scores = np.zeros(self.n, dtype=np.float32)
        for a, b in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist()):
            scores[self.documents[a:b]] += self.weights[a:b]
        scores[~unused] = 0
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if self.n > NEIGHBOURS else np.arange(self.n)
        best = best[scores[best] > 0]
        return best[np.argsort(-scores[best], kind="stable")]


def pack_shard(documents: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[Piece]:
    """Pieces that hold every id of ``documents`` once, in windows filled to the end.

    What is left for the last window is laid out in sequences whose lengths are
    powers of two, which need no padding either."""
    start = np.zeros(len(documents), dtype=np.int64)
    left = np.array([len(ids) for ids in documents])
    sequence = 0
    for i in np.flatnonzero(left >= window).tolist():  # long documents fill windows on their own
        while left[i] >= window:
            yield Piece(i, int(start[i]), window, sequence, 0)
            start[i], left[i], sequence = start[i] + window, left[i] - window, sequence + 1
    unused = left > 0
    if not unused.any():
        return
    index, order, seed = Index(documents, rarity), iter(np.flatnonzero(unused).tolist()), None
    while True:
        if seed is None and (seed := next((i for i in order if unused[i]), None)) is None:
            return
        held, room, spare = [], window, None
        unused[seed] = False
        held.append((seed, int(left[seed])))
        room -= int(left[seed])
        asks = documents[seed][start[seed] :]
        while room and spare is None and len(near := index.nearest(asks, unused)):  # short documents: ask for the next best
            for i in near.tolist():
                if left[i] <= room:
                    held.append((i, int(left[i])))
                    unused[i], room = False, room - int(left[i])
                elif spare is None:
                    spare = i
        while room and (spare is not None or (spare := next((i for i in order if unused[i]), None)) is not None):
            take = min(room, int(left[spare]))
            held.append((spare, take))
            unused[spare], room = False, room - take
            if take == left[spare]:
                spare = None
        offset, sizes = 0, [window] if not room else [1 << bit for bit in range((window - room).bit_length() - 1, -1, -1) if (window - room) >> bit & 1]
        for i, length in held:
            while length:
                take = min(length, sizes[0] - offset)
                yield Piece(i, int(start[i]), take, sequence, offset)
                start[i], left[i], length, offset = start[i] + take, left[i] - take, length - take, offset + take
                if offset == sizes[0]:
                    sizes, offset, sequence = sizes[1:], 0, sequence + 1
        seed = spare if spare is not None and left[spare] else None


def _tokens(docs: DataFrame, definition: bytes, end: int) -> DataFrame:
    """row (a number of its own), doc_id and ids (unsigned 32-bit, ``end`` last) of every
    row, written once to the shared folder: all later steps read ids instead of texts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        last, row = np.array([end], dtype="<u4").tobytes(), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for run in runs(texts_of(batch.column("text")), 3_000_000):
                ids = [x.tobytes() + last for x in words(definition).encode(run)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(run))), batch.column("doc_id").slice(at, len(run)), pa.array(ids, pa.binary())], names=["row", "doc_id", "ids"])
                at, row = at + len(run), row + len(run)

    path, schema = work_dir(docs.sparkSession, "llm", "tokens"), "row long, doc_id long, ids binary"
    docs.select("doc_id", "text").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype="<u4") for x in column.to_pylist()]


def _rarity(tokens: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """BM25's weight of each vocabulary entry, from its number of documents in the corpus;
    and whether enough documents share it to sort them by it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(size + 1, dtype=np.int64)  # the last counts documents
        for batch in batches:
            for ids in _ids(batch.column("ids")):
                seen = np.zeros(size + 1, dtype=bool)
                seen[ids] = seen[-1] = True
                documents += seen
        some = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(documents[some])], names=["token", "n"])

    found = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    documents = np.zeros(size + 1, dtype=np.int64)  # one row for each vocabulary entry at most came back
    documents[found["token"].to_numpy()] = found["n"].to_numpy()
    shared = documents[:-1] >= max(2, min(LEAST_SHARED, documents[-1] // 50))
    return np.log1p((documents[-1] - documents[:-1] + 0.5) / (documents[:-1] + 0.5)), shared


def _related_together(tokens: DataFrame, rarity: np.ndarray, shared: np.ndarray) -> DataFrame:
    """``tokens`` sorted across partitions by each document's rarest ``shared`` terms.

    Documents that have the rarest one in common are sorted by the next, so a term of
    very many documents is parted by their further terms, and full copies by row."""
    order = np.lexsort((-rarity, ~shared))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    n_shared = int(shared.sum())

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = [np.unique(rank[ids[:-1]]) for ids in _ids(batch.column("ids"))]
            keys = [x[x < n_shared][:QUERY_TERMS].astype(">u4").tobytes() for x in ranks]  # bytes sort as the numbers do
            yield batch.append_column("key", pa.array(keys, pa.binary()))

    keyed = tokens.mapInArrow(add_key, "row long, doc_id long, ids binary, key binary")
    return keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "ids")


def pack(docs: DataFrame, definition: bytes, window: int = 2048, end: int = 1, shard_tokens: int = 2_000_000) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``window`` ids.

    Columns: doc_id, start (ids of the document before the piece), ids (unsigned
    little-endian 32-bit numbers), doc_tokens (with the end id), sequence_id and
    offset (place in the sequence). Every id of every row of ``docs`` is in exactly
    one piece. Null and empty texts have only the end id; repeated rows are packed
    each. Sequences are ``window`` long, or a smaller power of two at the end of
    a task's share."""
    from tokenizers import Tokenizer

    tokens = _tokens(docs, definition, end)
    rarity, shared = _rarity(tokens, Tokenizer.from_buffer(definition).get_vocab_size())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence, doc_ids, documents, held = TaskContext.get().partitionId() << 33, [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            pieces = list(pack_shard(documents, rarity, window))
            rows = [(doc_ids[p.document], p.start, documents[p.document][p.start : p.start + p.length].tobytes(), len(documents[p.document]), sequence + p.sequence, p.offset) for p in pieces]
            sequence += 1 + max((p.sequence for p in pieces), default=-1)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch.column("ids"))):
                if held and held + len(ids) > shard_tokens:
                    yield packed()
                    doc_ids, documents, held = [], [], 0
                doc_ids.append(doc_id)
                documents.append(ids)
                held += len(ids)
        yield packed()

    return _related_together(tokens, rarity, shared).mapInArrow(fill, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` in sequences of up to 2,048 ids, with a checksum for each piece's ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
