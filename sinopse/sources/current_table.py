"""The persistent current-value table.

The table is a set of parts, each with one row per key at most. A merged batch becomes
a part of its own, so its cost depends on the batch and not on the series that it
touches. Readers take the winner of each key over all parts. The winner rule is a
maximum, so merging the same rows twice, or re-running a batch after a failure,
changes nothing.

Parts of about the same size are merged into one once there are several, small ones
with small ones. So the number of parts stays low, and a large part is rewritten only
when others have grown as large. A list tells which parts count: the entry that adds a
merged part takes its sources out at the same moment.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinopse.operators.current import CURRENT_COLUMNS, KEY, current_observations, in_key_order, pick_current
from sinopse.sources.ledger import add_numbers, latest_numbers

SERIES = "serie_id"
CURRENT_SCHEMA = (
    "codigo bigint, ano int, obs_id bigint, tabela string, sigla string, local string, "
    "valor double, data_carga string, carregado_em timestamp_ntz, parte string, serie_id bigint"
)
#: So many parts of one size class are merged. A class reaches to so many times its smallest size.
SAME_SIZE = 8
#: Keys of so many rows are few enough to be sent to every task.
FEW = 300_000
#: In the list a part has its number of rows, and this number once another part contains it.
_MERGED = 1 << 62


def _parts(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and number of rows of the parts that count, largest first: a few for each size class."""
    found = latest_numbers(spark, f"{path}/parts").where(F.col("numero") < _MERGED).collect()
    return sorted(map(tuple, found), key=lambda part: (-part[1], part[0]))


def _read(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    rows = spark.read.schema(CURRENT_SCHEMA).parquet(f"{path}/rows")
    return rows.where(F.col("parte").isin(names)).select(*CURRENT_COLUMNS)


def read_current_table(spark: SparkSession, path: str, payload: Iterable[str] | None = None) -> DataFrame:
    """The current rows, one per series, place and year.

    Keys of the largest part that no other part has come straight from it; only the
    others are merged. So a few new rows don't cause the whole table to be shuffled. If
    the other parts have many rows, all are merged at once, which shuffles each row once.
    ``payload`` names the columns to carry besides the key (default: all)."""
    parts = _parts(spark, path)
    names = [name for name, _ in parts]
    columns = CURRENT_COLUMNS if payload is None else (*KEY, *payload)
    if len(names) < 2:
        return _read(spark, path, names).select(*columns)
    if sum(size for _, size in parts[1:]) > FEW:
        return pick_current(_read(spark, path, names), payload)
    largest, others = _read(spark, path, names[:1]), _read(spark, path, names[1:])
    touched = others.select(*KEY).distinct()
    same = [largest[key].eqNullSafe(touched[key]) for key in KEY]
    merged = pick_current(largest.join(touched, same, "left_semi").unionByName(others), payload)
    return largest.join(touched, same, "left_anti").select(*columns).unionByName(merged)


def _write(rows: DataFrame, path: str, replaced: list[str]) -> None:
    """Add ``rows`` as a part that contains the ``replaced`` ones. They are written as they
    are partitioned, so each series should be in few partitions."""
    spark, name = rows.sparkSession, uuid.uuid4().hex
    folder = f"{path}/rows/parte={name}"
    rows.write.partitionBy(SERIES).parquet(folder)
    size = spark.read.schema("codigo bigint").parquet(folder).count()
    entries = [(name, size), *((old, _MERGED) for old in replaced)]
    add_numbers(spark.createDataFrame(entries, "nome string, numero bigint"), f"{path}/parts")


def merge_into_current(history: DataFrame, path: str) -> None:
    """Upsert history rows into the current table at ``path``: insert new
    keys, replace keys whose winner changes, keep everything else."""
    merge_current_rows(current_observations(history, in_order=True), path)


def merge_current_rows(rows: DataFrame, path: str) -> None:
    """As :func:`merge_into_current`, for rows that have one winner per key already, merged :func:`in_key_order`."""
    spark = rows.sparkSession
    _write(rows, path, [])
    classes = defaultdict(list)
    for name, size in _parts(spark, path):
        classes[int(math.log(size + 1, SAME_SIZE))].append(name)
    for names in classes.values():
        if len(names) >= SAME_SIZE:
            _write(pick_current(in_key_order(_read(spark, path, names))), path, names)
