from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sinopse.llm.sharding import shard, write_shards


def _check(rows, limit):
    """Shards are a prefix-free set, none too large, and no two siblings would fit one shard."""
    sizes, shards = defaultdict(int), {}
    for r in rows:
        sizes[r.shard] += r.n_bytes
        shards[r.shard] = r.shard_bytes
    assert sizes == shards
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    alone = {r.shard for r in rows if r.n_bytes > limit}
    assert all(size <= limit for name, size in sizes.items() if name not in alone)
    for name in names:
        if name:
            assert sum(size for other, size in sizes.items() if other.startswith(name[:-1])) > limit
    return sizes


@pytest.mark.parametrize("limit", [10**9, 50_000, 3_000])
def test_only_large_shards_are_split(documents, limit):
    rows = shard(documents, "doc_id", F.octet_length("text"), limit).collect()
    assert sorted(r.document.doc_id for r in rows) == sorted(r.doc_id for r in documents.collect())
    assert len(_check(rows, limit)) > 1 or limit == 10**9


def test_one_key_with_most_rows_is_parted(spark, odd_texts):
    docs = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("source"), F.lit("x" * 10).alias("text"))
    assert len(_check(shard(docs, "source", F.octet_length("text"), 500).collect(), 500)) > 60
    assert len(shard(odd_texts, "doc_id", F.octet_length("text"), 100).collect()) == odd_texts.count()
    assert shard(odd_texts.limit(0), "doc_id", F.octet_length("text"), 100).collect() == []


def test_shards_hold_their_documents(documents, odd_texts):
    clashing = odd_texts.selectExpr("*", "1 as in_shard", "2 as shard", "3 as document")
    for docs, limit in ((documents, 50_000), (clashing, 10**9), (odd_texts.limit(0), 100)):
        written = write_shards(docs, "doc_id", F.octet_length("text"), limit)
        assert sorted(map(repr, written.select("document.*").collect())) == sorted(map(repr, docs.collect()))
        sized = written.select("in_shard", F.octet_length("document.text").alias("n"), "shard_bytes", F.input_file_name().alias("file"))
        sizes = sized.groupBy("in_shard").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max("shard_bytes").alias("told"), F.count_distinct("file").alias("files")).collect()
        assert all(r.files == 1 and (r.size or 0) == r.told and (r.told <= limit or r.most > limit) for r in sizes)
