"""Exact search for the largest inner products, by norm buckets.

Vectors are put in blocks of similar length, longest first. A query's twentieth
best product among the longest vectors is a bound that its answers must reach.
For each block it gives a local cosine threshold: above 1 the block is skipped
(length pruning); a high one rules out single vectors by a few coordinates and
the length of the rest (coordinate pruning); a low one prunes nothing worth the
effort. What is left is multiplied out in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sinopse.llm.texts import kept

BLOCK = 2048
QUERY_BLOCK = 512
#: Local cosine thresholds from which a few coordinates rule out most vectors.
COORDINATE_COSINE = 0.6
FOCUS = 8
_BLOCK_SCHEMA = "block long, longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame, rows: int, width: int) -> DataFrame:
    """Blocks of ``rows`` vectors of similar length: ids and one matrix of whole numbers each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        ids, matrix = np.empty(0, np.int64), np.empty((0, width), np.int64)

        def block(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            longest = float(np.sqrt((b.astype(float) ** 2).sum(axis=1)).max())
            columns = [pa.array([number], pa.int64()), pa.array([longest]), pa.array([a.tobytes()], pa.binary()), pa.array([b.tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "longest", "ids", "vectors"])

        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            new = np.zeros((len(sizes), width), dtype=np.int64)  # shorter vectors end in zeros
            new[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            ids, matrix = np.concatenate((ids, batch.column("vec_id").to_numpy())), np.concatenate((matrix, new))
            while len(ids) >= rows:
                yield block(ids[:rows], matrix[:rows])
                ids, matrix, number = ids[rows:], matrix[rows:], number + 1
        if len(ids):
            yield block(ids, matrix)

    ordered = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(pack, _BLOCK_SCHEMA)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; by floats where those are exact, which is much faster."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if most < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, smaller ids first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def _survivors(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, bound: float) -> np.ndarray:
    """Coordinate pruning: vectors whose product can reach ``bound``, judged by the
    query's largest coordinates and the lengths of both remainders."""
    focus = np.argsort(-np.abs(query))[:FOCUS]
    part = vectors[:, focus].astype(float)
    rest = np.sqrt(np.maximum(lengths**2 - (part**2).sum(axis=1), 0) * max(0.0, float((query.astype(float) ** 2).sum() - (query[focus].astype(float) ** 2).sum())))
    return np.flatnonzero(part @ query[focus] + rest >= bound - 1e-6 * abs(bound) - 1e-6)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` largest inner products of each query.

    ``vectors`` has vec_id and vector (an array of whole numbers). Queries are the
    rows where ``is_query`` holds; all rows but those with the query's own id are
    searched. Equal scores go to the smaller id. Shorter vectors count as ending
    in zeros; rows without an id take no part; repeated rows are separate
    candidates. Queries go out in blocks, and each meets only the vector blocks
    that its bound leaves, so the work is spread over blocks of either side."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    vectors = kept(vectors.dropna().select("vec_id", "vector", length.alias("length"), is_query.alias("is_query")))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = kept(_blocks(vectors, BLOCK, width))
    queries = _blocks(vectors.filter("is_query").select("vec_id", "vector", "length").dropDuplicates(["vec_id"]), QUERY_BLOCK, width)
    # 16 bytes for each 2,048 vectors, and the one block of the longest vectors.
    directory = blocks.select("block", "longest").orderBy(F.desc("longest"), "block").toArrow()
    numbers, longest = directory["block"].to_numpy(), directory["longest"].to_numpy()
    first = blocks.filter(F.col("block") == int(numbers[0])).first() if len(numbers) else None

    def matrices(row_ids: bytes, row_vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row_ids, np.int64), np.frombuffer(row_vectors, np.int64).reshape(-1, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query block once for each vector block that some of its queries need."""
        first_ids, first_vectors = matrices(first.ids, first.vectors)
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = matrices(row["ids"], row["vectors"])
                scores = _products(own, first_vectors)
                others = [s[first_ids != i] for i, s in zip(ids, scores)]
                bounds = np.array([np.partition(s, len(s) - k)[len(s) - k] if len(s) >= k else -np.inf for s in others], dtype=float)
                lengths = np.sqrt((own.astype(float) ** 2).sum(axis=1))
                for number, most in zip(numbers, longest):
                    need = lengths * most * (1 + 1e-9) >= bounds
                    if need.any():
                        columns = [[number], [ids[need].tobytes()], [own[need].tobytes()], [bounds[need].tobytes()]]
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["block", "query_ids", "queries", "bounds"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = matrices(row["ids"], row["vectors"])
                query_ids, queries = matrices(row["query_ids"], row["queries"])
                bounds, lengths = np.frombuffer(row["bounds"]), np.sqrt((own.astype(float) ** 2).sum(axis=1))
                sizes = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
                cosines = bounds / np.maximum(sizes * row["longest"], 1e-300)
                narrow, found = cosines >= COORDINATE_COSINE, []
                dense = iter(_products(queries[~narrow], own))
                for i, query in enumerate(queries):
                    if narrow[i]:
                        some = _survivors(query, own, lengths, bounds[i])
                        scores = _products(query[None], own[some])[0]
                    else:
                        scores = next(dense)
                        some = np.flatnonzero(scores >= bounds[i])
                        scores = scores[some]
                    other = ids[some] != query_ids[i]
                    some, scores = some[other], scores[other]
                    best = _best(scores, ids[some], k)
                    found.append((np.full(len(best), query_ids[i]), ids[some[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    wanted = queries.mapInArrow(assign, "block long, query_ids binary, queries binary, bounds binary")
    found = wanted.join(blocks, "block").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down. Vectors that
    are null or hold null or non-finite components are left out."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & ~bad).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest products of every twentieth vector of the table ``embeddings``
    with all others."""
    vectors = whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return largest_products(vectors, F.col("vec_id") % 20 == 0)
