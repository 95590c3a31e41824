"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits. Two documents link if theirs differ in at most three.
Cut into five blocks, such a pair agrees on two whole blocks at least, so each
fingerprint enters ten tries, one for each choice of two blocks as the root path.
Below a root, pairs of trie nodes are walked together: the bits in which they
differ add up, and a pair of nodes is left as soon as the sum is above three."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.components import connected_components, smallest_labels
from sinopse.llm.texts import kept, texts_of

MOST_BITS = 3
BLOCKS = 5
SEED = 42
#: A trie with more fingerprints is split on further blocks before one task walks it.
MOST_IN_TRIE = 2048


def _simhash(text: bytes, size: int) -> int:
    """Fingerprint of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(1, len(words) - size + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65_536):
        part = hashes[start : start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash(size: int = 3):
    """A column function: text to its fingerprint over shingles of ``size`` words.

    A shorter text is one shingle; a text without words, and a null, is 0."""

    @F.arrow_udf("long")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array([_simhash(x, size) for x in texts_of(text)], pa.int64())

    return fingerprint


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(bits: list[int], n: int) -> list[int]:
    """Masks of ``n`` runs of about equal length of the given bit numbers."""
    cuts = [len(bits) * i // n for i in range(n + 1)]
    return [sum(1 << bit for bit in bits[a:b]) for a, b in pairwise(cuts)]


def _root_masks() -> list[int]:
    """Pigeonhole: at most three differing bits leave two of five blocks alone."""
    return [a | b for a, b in combinations(_parts(list(range(64)), BLOCKS), BLOCKS - MOST_BITS)]


def _finer_masks(mask: int) -> list[int]:
    """``mask`` with a further quarter of the other bits: one quarter is free of differences."""
    rest = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | part for part in _parts(rest, MOST_BITS + 1)]


def _tries(prints: DataFrame) -> DataFrame:
    """One row for each fingerprint and trie, tries of one fingerprint left out.

    Very full tries (a crowd of near copies) are taken apart on further bits,
    until a task can walk each; no pair is lost, as the masks cover every choice."""
    masks = _root_masks()
    rows = prints.select("node", "print", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    done = []
    while True:
        rows = rows.withColumn("root", F.col("print").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "root").agg(F.count("*").alias("n")).filter("n > 1")
        crowded = kept(sizes.filter(F.col("n") > MOST_IN_TRIE).select("mask", "root"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows])
        done.append(rows.join(crowded, ["mask", "root"], "left_anti"))
        finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in _finer_masks(m)]))])
        rows = rows.join(crowded, ["mask", "root"], "left_semi").select("node", "print", F.explode(finer[F.col("mask")]).alias("mask"))
        masks = sorted({f for m in masks for f in _finer_masks(m)})


def _close_pairs(prints: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs within one group that differ in at most three bits.

    ``prints`` is sorted within each group, so a trie node is a range of rows.
    All groups are walked level by level at once; a node pair is (first range,
    second range, bits that differ so far)."""
    bounds = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
    lo, hi = bounds[:-1], bounds[1:]
    big = hi - lo > 1
    a0, a1 = lo[big], hi[big]
    b0, b1, far = a0, a1, np.zeros(len(a0), dtype=np.int8)
    for bit in range(63, -1, -1):
        if not len(a0):
            break
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        apart = a0 != b0  # a node paired with itself has its mixed pair once
        steps = ((a0, am, b0, bm, far, None), (am, a1, bm, b1, far, None), (a0, am, bm, b1, far + 1, None), (am, a1, b0, bm, far + 1, apart))
        found = []
        for p0, p1, q0, q1, d, only in steps:
            keep = (p1 > p0) & (q1 > q0) & (d <= MOST_BITS) & ~((p0 == q0) & (p1 - p0 < 2))
            keep = keep if only is None else keep & only
            found.append((p0[keep], p1[keep], q0[keep], q1[keep], d[keep]))
        a0, a1, b0, b1, far = map(np.concatenate, zip(*found))
    return a0, b0


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the tries of one partition, whose rows are sorted by trie.

    Of each trie's links only a star to its smallest linked node is given, so a
    crowd of near copies yields as many rows as it has members."""
    columns = ("mask", "root", "print", "node")
    held = {name: np.empty(0, dtype=np.int64) for name in columns}

    def links(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        new = np.concatenate(([False], (np.diff(rows["mask"]) != 0) | (np.diff(rows["root"]) != 0)))
        group, found = np.cumsum(new), []
        counts = np.bincount(group) if len(group) else np.empty(0, dtype=np.int64)
        spent = np.cumsum(np.where(counts > 1, counts * counts, 0)) // (4 * MOST_IN_TRIE**2)
        edges = np.concatenate(([0], np.cumsum(counts)))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(spent)) + 1, [len(counts)]))
        for a, b in pairwise(edges[cuts].tolist()):  # crowded tries a few at a time
            if b - a > 1:
                i, j = _close_pairs(rows["print"][a:b].view(np.uint64), group[a:b])
                found.append(smallest_labels(rows["node"][a:b][i], rows["node"][a:b][j]))
        node, label = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(label)], names=["a", "b"])

    for batch in batches:
        rows = {name: np.concatenate((held[name], batch.column(name).to_numpy(zero_copy_only=False))) for name in columns}
        n = len(rows["mask"])
        open_ = (rows["mask"] == rows["mask"][-1]) & (rows["root"] == rows["root"][-1]) if n else np.empty(0, bool)
        end = n - int(open_.sum())
        yield links({name: rows[name][:end] for name in columns})
        held = {name: rows[name][end:] for name in columns}
    yield links(held)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most three bits.

    ``prints`` has one row (node, print) for each distinct fingerprint. The
    links connect exactly the nodes that all such pairs connect."""
    ordered = _tries(prints).repartition("mask", "root").sortWithinPartitions("mask", "root", (F.col("print").bitwiseXOR(F.lit(-(1 << 63)))))
    return ordered.select("mask", "root", "print", "node").mapInArrow(_walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, text: str | Column = "text") -> DataFrame:
    """doc_id, print (the fingerprint as a number) and component_id of every row.

    component_id is the smallest doc_id that links of at most three differing
    bits reach, the row's own included. Equal fingerprints are one node, however
    many documents share them. Null and empty texts share fingerprint 0. Rows
    without an id get the component of their fingerprint (null if no row of it
    has an id); repeated rows each come back."""
    prints = kept(docs.select("doc_id", simhash(shingle)(text).alias("print")))
    nodes = kept(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    components = connected_components(link_fingerprints(nodes.dropna()))
    labels = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "print")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every row of the table ``documents``."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
