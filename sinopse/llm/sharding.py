"""Shards of bounded size by extendible hashing.

Every document has a string of hash bits. A shard is the set of documents whose
bits begin with its prefix. Starting from one shard of all, only a shard above
the byte limit is split, on the next bit, so shards stay few and even, and adding
documents later splits only the shards that have grown too large.

The directory of prefixes is built from hash bits and sizes alone. The documents are
then read once more, dealt by the directory, and each shard is written to a folder of its
own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.llm.texts import kept, written
from sinopse.session import work_dir

#: Bits from the key, then bits from the whole row, which part rows of one key.
KEY_BITS, ROW_BITS = 40, 23
BITS = KEY_BITS + ROW_BITS
#: Bits by which a shard that is still too large is refined in one pass.
STEP = 8


def _bits(key: str, row: Column) -> Column:
    """Hash bits of a key, then of what tells its rows apart."""
    return F.shiftleft(F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64 - KEY_BITS)), ROW_BITS).bitwiseOR(
        F.call_function("shiftrightunsigned", F.xxhash64(row), F.lit(64 - ROW_BITS))
    )


def directory(rows: DataFrame, limit: int) -> pa.Table:
    """first (smallest bits), depth, shard_bytes and shard_rows of every shard, in order of first.

    ``rows`` has bits and n_bytes. There are about two shards for each ``limit`` bytes at
    most, besides those of single rows above it, so the directory is small."""
    rows = written(rows)
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    found, start, end = [], 0, min(BITS, (total // limit).bit_length() + 3)
    while True:
        shards, rows = _split(rows, start, end, limit)
        found.append(shards.toArrow())
        if rows is None:
            return pa.concat_tables(found).sort_by("first")
        start, end = end, min(BITS, end + STEP)


def _split(rows: DataFrame, start: int, end: int, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Shards between two depths for ``rows``, all of which are in shards too large at
    ``start``; and the rows of those still too large at ``end``.

    The rows are summed once into cells of the finest depth. The cells, not the
    rows, are then summed for each coarser depth."""
    cell = F.shiftright("bits", BITS - end)
    cells = kept(rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")))
    depths = F.explode(F.sequence(F.lit(start), F.lit(end)))
    nodes = cells.select("cell", "n", "rows", depths.alias("depth")).withColumn("node", F.call_function("shiftright", "cell", (F.lit(end) - F.col("depth")).cast("int")))
    sizes = nodes.groupBy("depth", "node").agg(F.sum("n").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    fits = sizes.filter((F.col("shard_bytes") <= limit) | (F.col("depth") == BITS))
    first = nodes.join(fits, ["depth", "node"]).groupBy("cell").agg(F.min(F.struct("depth", "node", "shard_bytes", "shard_rows")).alias("s"))
    placed = kept(cells.select("cell").join(first, "cell", "left"))
    shards = placed.filter("s is not null").select("s.*").distinct()
    shards = shards.select(F.call_function("shiftleft", "node", (F.lit(BITS) - F.col("depth")).cast("int")).alias("first"), F.col("depth").cast("long").alias("depth"), "shard_bytes", "shard_rows")
    open_ = placed.filter("s is null").select("cell")
    return shards, None if open_.isEmpty() else rows.withColumn("cell", cell).join(open_, "cell", "left_semi").drop("cell")


def shard(docs: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """document (all columns of a row of ``docs``), n_bytes, shard (the prefix as text,
    empty for a single shard) and shard_bytes.

    ``size`` is a row's bytes. Rows of one key go together while their shard fits the
    limit, and are parted by their other columns beyond it. Only a row that is larger than
    the limit by itself makes a larger shard, on its own if any bits are left to part
    it. Null keys are one key; null sizes count as 0."""
    n_bytes = F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes")
    rows = docs.select(F.struct(*docs.columns).alias("document"), n_bytes, _bits(key, F.struct(*docs.columns)).alias("bits"))
    shards = directory(rows.select("bits", "n_bytes"), limit)
    if any(n > limit and count > 1 for n, count in zip(shards["shard_bytes"].to_pylist(), shards["shard_rows"].to_pylist())):
        # Rows that are equal in all columns fill a shard: only a stored number tells them apart.
        numbered = written(docs.select(F.struct(*docs.columns).alias("document"), n_bytes, F.monotonically_increasing_id().alias("row")))
        rows = numbered.select("document", "n_bytes", _bits(f"document.{key}", F.col("row")).alias("bits"))
        shards = directory(rows.select("bits", "n_bytes"), limit)
    first, depth, sizes = (shards[name].to_numpy() for name in ("first", "depth", "shard_bytes"))

    @F.arrow_udf("struct<shard: string, shard_bytes: long>")
    def find(bits: pa.Array) -> pa.Array:
        at = np.searchsorted(first, bits.to_numpy(), "right") - 1
        names = {i: f"{first[i]:0{BITS}b}"[: depth[i]] for i in np.unique(at).tolist()}
        return pa.StructArray.from_arrays([pa.array(map(names.__getitem__, at.tolist()), pa.string()), pa.array(sizes[at], pa.int64())], names=["shard", "shard_bytes"])

    return rows.select("document", "n_bytes", find("bits").alias("found")).select("document", "n_bytes", "found.*")


def write_shards(docs: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """The result of :func:`shard` as it was written, with in_shard for shard: "s" and the prefix.

    Every shard is one folder ``in_shard=...`` in the shared checkpoint folder."""
    path = work_dir(docs.sparkSession, "llm", "shards")
    placed = shard(docs, key, size, limit).select("document", "n_bytes", "shard_bytes", F.concat(F.lit("s"), "shard").alias("in_shard"))
    placed.repartition("in_shard").write.partitionBy("in_shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(spark: SparkSession, folder: str, limit: int = 16 << 20) -> DataFrame:
    """The table ``documents`` written in shards of at most 16 MiB of text: for every document
    written, its shard, the shard's bytes, and the size and a checksum of its text."""
    shards = write_shards(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", F.octet_length("text"), limit)
    checksum = F.crc32(F.col("document.text").cast("binary")).alias("text_crc32")
    return shards.select(F.substring("in_shard", 2, BITS).alias("shard"), "document.doc_id", "n_bytes", checksum, "shard_bytes")
