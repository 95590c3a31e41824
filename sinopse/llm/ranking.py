"""Ranked search of all documents for the words of many short texts.

The index is parted by term. Each owner has the postings of its terms, rare terms with
the first owner and the most common with the last, each about equally many. The items
asked for go in bundles from owner to owner. A bundle carries the sums of the documents
found so far, an owner adds what its own terms give, and the last one picks the best. Rare
terms come first, so the sums carried along stay few. An owner's postings and a
bundle's sums are both cut into the same blocks of documents and meet block by block, so
no term or item is too common for a task. Scores are whole numbers: the order of adding
changes nothing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sinopse.llm.texts import kept, runs, texts_of
from sinopse.session import work_dir

OWNERS = 3
#: Documents in a block, and items in a bundle: what a task holds at once.
BLOCK, BUNDLE = 4096, 256
#: One scan of the documents serves items with about so many terms together: their terms are sent to all tasks.
MOST_TERMS = 200_000
#: Bytes that part terms become spaces, and A-Z is lowered. All bytes beyond ASCII belong to terms.
_TERMS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
_INT, _LONG, _PLACE = np.dtype("<i4"), np.dtype("<i8"), np.dtype("<u2")


def terms_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, in order."""
    return text.translate(_TERMS).split()


def _rows(names: str, types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=names.split())


def _item_terms(items: DataFrame) -> DataFrame:
    """item (a number of its own), item_id and its different terms."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(text))) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], names=["item", "item_id", "terms"])

    numbered = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
    return kept(numbered.mapInArrow(split, "item long, item_id long, terms array<binary>"))


class Bundles:
    """The items of one scan and their terms, as all tasks know them."""

    def __init__(self, items: pa.Table, size: int) -> None:
        self.size = size
        self.item_ids = items["item_id"].to_pylist()
        found = items["terms"].to_pylist()
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*found)))}
        self.terms = [np.array([self.numbers[term] for term in terms], dtype=np.int64) for terms in found]

    def parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each bundle's number and which terms its items have."""
        for number in range((len(self.terms) - 1) // self.size + 1):
            has = np.zeros(len(self.numbers), dtype=bool)
            has[np.concatenate(self.of(number))] = True
            yield number, has

    def of(self, bundle: int) -> list[np.ndarray]:
        """The terms of each item of a bundle, as numbers."""
        return self.terms[bundle * self.size : (bundle + 1) * self.size]


def _blocks(docs: DataFrame, bundles, size: int) -> DataFrame:
    """Blocks of documents: their ids and lengths in terms, and a posting (term, place in the
    block, times) for each of their terms that an item has. Written once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers, block = bundles.value.numbers, TaskContext.get().partitionId() << 32
        ids, sizes, terms, places, times = [], [], [], [], []

        def packed() -> pa.RecordBatch:
            arrays = [np.array(x, t).tobytes() for x, t in ((ids, _LONG), (sizes, _LONG), (terms, _INT), (places, _PLACE), (times, _INT))]
            return _rows("block n_docs n_terms ids sizes terms places times", [pa.int64()] * 3 + [pa.binary()] * 5, [(block, sum(map(bool, sizes)), sum(sizes), *arrays)])

        for batch in batches:
            doc_ids, at = batch.column("doc_id").to_pylist(), 0
            for run in runs(texts_of(batch.column("text"))):
                for text in run:
                    found = Counter(terms_of(text))
                    for term in found.keys() & numbers.keys():
                        terms.append(numbers[term])
                        places.append(len(ids))
                        times.append(found[term])
                    ids.append(-(1 << 63) if doc_ids[at] is None else doc_ids[at])
                    sizes.append(found.total())
                    at += 1
                    if len(ids) == size:
                        yield packed()
                        block += 1
                        for held in (ids, sizes, terms, places, times):
                            held.clear()
        if ids:
            yield packed()

    path, schema = work_dir(docs.sparkSession, "llm", "postings"), "block long, n_docs long, n_terms long, ids binary, sizes binary, terms binary, places binary, times binary"
    docs.select("doc_id", "text").mapInArrow(read, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _document_counts(blocks: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term is; one row for each term at most comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                total += np.bincount(np.frombuffer(terms, _INT), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    found = blocks.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, dtype=np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def _owned(blocks: DataFrame, bundles, mine: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """An owner's postings for each bundle and block, sorted by term, with what each adds to a score."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(bundles.value.parts())
        for batch in batches:
            for row in batch.to_pylist():
                terms, places, times = (np.frombuffer(row[k], t) for k, t in (("terms", _INT), ("places", _PLACE), ("times", _INT)))
                some = np.flatnonzero(mine[terms])
                some = some[np.argsort(terms[some], kind="stable")]
                terms, places, times = terms[some], places[some], times[some].astype(np.int64)
                length = 50 + 50 * np.frombuffer(row["sizes"], _LONG)[places] * n_docs // n_terms
                adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length))
                for bundle, has in parts:
                    if (asked := has[terms]).any():
                        yield _rows("bundle block terms places adds", [pa.int32(), pa.int64()] + [pa.binary()] * 3, [(bundle, row["block"], terms[asked].tobytes(), places[asked].tobytes(), adds[asked].tobytes())])

    return blocks.select("block", "sizes", "terms", "places", "times").mapInArrow(select, "bundle int, block long, terms binary, places binary, adds binary")


def _sums(postings: pa.Table, carried: pa.Table, items: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each item's documents (places in the block) and their sums, once this owner has added its terms."""
    column = lambda table, name, t: np.frombuffer(table[name][0].as_py(), t) if table.num_rows else np.empty(0, t)
    terms, places, adds = (column(postings, k, t) for k, t in (("terms", _INT), ("places", _PLACE), ("adds", _LONG)))
    held = column(carried, "items", _PLACE), column(carried, "places", _PLACE), column(carried, "sums", _LONG)
    edges = np.searchsorted(held[0], np.arange(len(items) + 1)).tolist()
    for item, (a, b) in enumerate(pairwise(edges)):
        total = np.zeros(len(carried["ids"][0].as_py()) // 8, dtype=np.int64)
        total[held[1][a:b]] = held[2][a:b]
        own = items[item]
        for start, end in zip(np.searchsorted(terms, own).tolist(), np.searchsorted(terms, own, "right").tolist()):
            if start < end:
                total[places[start:end]] += adds[start:end]
        some = np.flatnonzero(total)
        yield item, some, total[some]


def _search(docs: DataFrame, items: pa.Table, k: int, block: int, bundle: int) -> DataFrame:
    """item, item_id, doc_id and score of the best documents of each block, for the items of one scan."""
    spark = docs.sparkSession
    bundles = spark.sparkContext.broadcast(known := Bundles(items, bundle))
    blocks = _blocks(docs, bundles, block)
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    counts = _document_counts(blocks, len(known.numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counts.tolist()], dtype=np.int64)
    order, owner = np.argsort(counts, kind="stable"), np.zeros(len(counts), dtype=np.int64)
    owner[order] = (np.cumsum(counts[order]) - counts[order]) * OWNERS // max(1, counts.sum())

    def carry(postings: pa.Table, carried: pa.Table) -> pa.Table:
        items = bundles.value.of(carried["bundle"][0].as_py())
        found = [(np.full(len(places), item, _PLACE), places.astype(_PLACE), sums) for item, places, sums in _sums(postings, carried, items)]
        arrays = [pa.array([np.concatenate(x).tobytes()], pa.binary()) for x in zip(*found)]
        return pa.table([carried["bundle"], carried["block"], carried["ids"], *arrays], names=["bundle", "block", "ids", "items", "places", "sums"])

    def pick(postings: pa.Table, carried: pa.Table) -> pa.Table:
        """The last owner's part: sums are complete, and each item's best documents go on."""
        number, ids = carried["bundle"][0].as_py(), np.frombuffer(carried["ids"][0].as_py(), _LONG)
        found = [[np.empty(0, np.int64)] * 3]
        for item, places, sums in _sums(postings, carried, bundles.value.of(number)):
            places, sums = places[named := ids[places] > -(1 << 63)], sums[named]
            best = np.lexsort((ids[places], -sums))[:k]
            found.append([np.full(len(best), number * bundle + item), ids[places[best]], sums[best]])
        item, doc_id, score = map(np.concatenate, zip(*found))
        return pa.table([item, pa.array([bundles.value.item_ids[i] for i in item.tolist()], pa.int64()), doc_id, score], names=["item", "item_id", "doc_id", "score"])

    schema = "bundle int, block long, ids binary, items binary, places binary, sums binary"
    numbers = F.explode(F.sequence(F.lit(0), F.lit((len(known.terms) - 1) // bundle)))
    carried = blocks.select(numbers.alias("bundle"), "block", "ids", *[F.lit(b"").alias(name) for name in ("items", "places", "sums")])
    for i in range(OWNERS):
        postings = _owned(blocks, bundles, owner == i, weights, n_docs, n_terms)
        meeting = postings.groupBy("bundle", "block").cogroup(carried.groupBy("bundle", "block"))
        carried = meeting.applyInArrow(*((carry, schema) if i < OWNERS - 1 else (pick, "item long, item_id long, doc_id long, score long")))
    return carried


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block: int = BLOCK, bundle: int = BUNDLE, most_terms: int = MOST_TERMS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the ``k`` best documents for each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Only documents that
    share a term with an item are returned for it, equal scores by smaller doc_id.
    Null texts have no terms. Documents without an id count in the statistics but are not
    returned. Repeated rows, of documents and of items, are ranked and answered each.
    ``block`` and ``bundle`` (documents and items that a task holds) are 65,536 at most."""
    found = _item_terms(items).filter(F.size("terms") > 0)
    scans = 1 + found.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // most_terms
    part = F.pmod(F.xxhash64("item"), F.lit(scans))
    best = None
    for scan in range(scans):
        asked = found.filter(part == scan).toArrow()
        if asked.num_rows:
            some = _search(docs, asked, k, block, bundle).withColumn("scan", F.lit(scan))
            best = some if best is None else best.unionByName(some)
    if best is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("scan", "item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of the table ``documents`` that are nearest in words to each item of ``benchmark``."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
