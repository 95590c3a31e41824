"""Current values: the loaded-row history merged into one row per series,
place and year.

Each (serie_id, codigo, ano) keeps the row with the greatest load time, ties
going to the greater record id. A later NULL value is a revision like any
other and replaces an earlier number. Rows that repeat a record id are exact
copies, so the maximum already absorbs them and no separate de-duplication
pass (and no extra shuffle) is needed.

The merge is a hash-partitioned aggregate with a map-side partial step: the
history is never sorted globally and no key holds more than its own
revisions, so it scales with the number of keys, not with the skew of places.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.functions._cols import as_col

KEY = ("serie_id", "codigo", "ano")

# Output columns of a current row, in order.
CURRENT_COLUMNS = (
    "serie_id",
    "codigo",
    "ano",
    "obs_id",
    "tabela",
    "sigla",
    "local",
    "valor",
    "data_carga",
    "carregado_em",
)

# Columns carried through the merge, after the ordering fields.
_PAYLOAD = ("tabela", "sigla", "local", "valor", "data_carga")


def year_from_text(col: Column | str) -> Column:
    """Year written as text, possibly padded with spaces, as an integer."""
    return F.trim(as_col(col)).try_cast("int")


def select_series(catalog: DataFrame, **members: str | Iterable[str]) -> DataFrame:
    """Catalogue rows whose columns equal the given member or lie in the given
    set, e.g. ``select_series(cat, tema='analfabetismo', nivel=['pais'])``."""
    cond = F.lit(True)
    for name, wanted in members.items():
        if isinstance(wanted, str):
            cond = cond & (F.col(name) == wanted)
        else:
            cond = cond & F.col(name).isin(list(wanted))
    return catalog.where(cond)


def restrict_to_series(obs: DataFrame, series: DataFrame | None) -> DataFrame:
    """Keep history rows of the given catalogue rows (a semi-join on serie_id
    against the small catalogue, applied before any shuffle)."""
    if series is None:
        return obs
    return obs.join(series.select("serie_id"), "serie_id", "left_semi")


def current_observations(
    obs: DataFrame,
    series: DataFrame | None = None,
    cluster_by: Iterable[str] | None = None,
    payload: Iterable[str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Merge the history into current rows (see the module docstring).

    ``series`` restricts the merge to some catalogue rows first.
    ``cluster_by`` hash-partitions the history on a prefix of the key before
    the merge, so a later grouping on that prefix (e.g. per series and place)
    reuses the same partitioning instead of shuffling again.
    ``in_order`` partitions the history by ranges of the key before the merge, so
    the current rows of a series come out together (see :func:`in_key_order`).
    ``payload`` names the columns to carry (default: all). Fields inside the
    aggregated struct cannot be pruned by the optimizer, so naming only what
    a report needs keeps the scan to those columns.
    """
    rows = restrict_to_series(obs, series).withColumn("ano", year_from_text("ano"))
    if cluster_by:
        rows = rows.repartition(*cluster_by)
    if in_order:
        rows = in_key_order(rows)
    return pick_current(rows, payload)


def in_key_order(rows: DataFrame) -> DataFrame:
    """Rows partitioned by ranges of the key.

    Merging them needs no other shuffle, and a series stays in few partitions, ready to
    be written. All rows of a key meet in one task: its revisions, one for each load. A
    place with many rows is still split by year."""
    return rows.repartitionByRange(*KEY)


def pick_current(rows: DataFrame, payload: Iterable[str] | None = None) -> DataFrame:
    """The winning row per key among rows whose year is already an integer
    (history rows, or current rows of an earlier merge plus new ones).

    With ``payload`` the result has the key and those columns; otherwise
    every current-row column."""
    carried = _PAYLOAD if payload is None else tuple(c for c in payload if c not in ("carregado_em", "obs_id"))
    winner = F.max(F.struct("carregado_em", "obs_id", *carried)).alias("w")
    merged = rows.groupBy(*KEY).agg(winner)
    out = CURRENT_COLUMNS[3:] if payload is None else tuple(payload)
    return merged.select(*KEY, *(F.col(f"w.{c}").alias(c) for c in out))


def current_with_catalog(
    obs: DataFrame,
    catalog: DataFrame,
    cluster_by: Iterable[str] | None = None,
    payload: Iterable[str] | None = ("valor",),
    **members: str | Iterable[str],
) -> DataFrame:
    """Current rows of the selected series, with tema, nivel and segmento.
    By default only ``valor`` is carried besides the key."""
    series = select_series(catalog, **members) if members else catalog
    cur = current_observations(obs, series, cluster_by=cluster_by, payload=payload)
    return cur.join(series.select("serie_id", "tema", "nivel", "segmento"), "serie_id")


def latest_year(obs: DataFrame, catalog: DataFrame, name: str = "ano_atual", **members: str | Iterable[str]) -> DataFrame:
    """One-row frame with the greatest year among the selected series' rows.

    Every key present in the history has a current row, so the greatest year
    of the raw rows equals that of the current rows; no merge is needed.
    """
    rows = restrict_to_series(obs, select_series(catalog, **members))
    return rows.agg(F.max(year_from_text("ano")).alias(name))


def latest_year_by(
    obs: DataFrame, catalog: DataFrame, by: str = "tema", name: str = "ano_atual"
) -> DataFrame:
    """Greatest year per catalogue column (one row per member, e.g. per tema)."""
    per_series = obs.groupBy("serie_id").agg(F.max(year_from_text("ano")).alias(name))
    return per_series.join(catalog.select("serie_id", by), "serie_id").groupBy(by).agg(F.max(name).alias(name))


# DuckDB SQL for the current rows, the shared first step of the reference SQL
# of the reports. It expects a view named observations.
CURRENT_ROWS_SQL = """
current_rows AS (
    SELECT serie_id, codigo, ano, obs_id, tabela, sigla, local, valor, data_carga, carregado_em
    FROM (
        SELECT o.*, ROW_NUMBER() OVER (
            PARTITION BY serie_id, codigo, ano ORDER BY carregado_em DESC, obs_id DESC) AS rn
        FROM (SELECT obs_id, tabela, serie_id, sigla, codigo, local,
                     TRY_CAST(TRIM(ano, ' ') AS INTEGER) AS ano, valor, data_carga, carregado_em
              FROM observations) o
    ) WHERE rn = 1
)
"""

UPSERT_OBSERVATIONS_SQL = "WITH " + CURRENT_ROWS_SQL + "SELECT * FROM current_rows"
