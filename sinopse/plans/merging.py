"""Delivered wide exports brought into the series that the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import strip_accents
from sinopse.operators.current import CURRENT_COLUMNS, KEY, in_key_order
from sinopse.session import materialize
from sinopse.sources.current_table import merge_current_rows, read_current_table
from sinopse.sources.exports import current_wide_lines, parse_headers, tidy_wide_rows
from sinopse.sources.tables_io import replace_table

EXPORT, HISTORY = "exportacao", "historico"
EXPORT_ID = 1 << 62
#: Folder that holds one subfolder per theme.
ROOT_FOLDER = "bases"
SEGMENTS = ("homens", "mulheres", "brancos", "pretos_pardos")


def _tema(folder: F.Column) -> F.Column:
    """A theme's name from its folder; inequality is filed by the index's full name."""
    name = F.replace(F.lower(strip_accents(folder)), F.lit(" "), F.lit("_"))
    return F.regexp_replace(name, "^indice_", "")


def export_values(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every value of the loadable wide exports, with the series its file belongs to
    (serie_id NULL if there is none) and its delivery time."""
    rows, outcomes = tidy_wide_rows(lines, materialize=True, keep_source=True)
    folder = F.regexp_extract("caminho", f"(?:^|/){ROOT_FOLDER}/([^/]+)/", 1)
    headers = parse_headers(current_wide_lines(lines)).dropDuplicates(["caminho"]).select("caminho", "nivel")
    segment = F.regexp_extract("tabela", f"_({'|'.join(SEGMENTS)})$", 1)
    files = outcomes.join(headers, "caminho").select(
        "caminho",
        "recebido_em",
        _tema(folder).alias("tema"),
        F.when(F.col("nivel") == "brasil", "pais").otherwise(F.col("nivel")).alias("nivel"),
        F.when(segment == "", "total").otherwise(segment).alias("segmento"),
    )
    series = files.join(catalog.select("serie_id", "tema", "nivel", "segmento"), ["tema", "nivel", "segmento"], "left")
    return rows.join(series.select("caminho", "recebido_em", "serie_id"), "caminho")


def current_exports(exported: DataFrame) -> DataFrame:
    """Export values of a known series as current rows, one per key.

    Of values for one key the latest delivery's counts, then the one with the greatest
    path and line. They have no record id, and share one above all others, so an export
    wins over a load of the same time."""
    row = F.struct("tabela", "sigla", "local", "valor", F.col("data_carga").cast("string").alias("data_carga"), F.col("recebido_em").alias("carregado_em"))
    last = exported.where("serie_id IS NOT NULL").groupBy(*KEY).agg(F.max_by(row, F.struct("recebido_em", "caminho", "linha")).alias("row"))
    return last.select(F.lit(EXPORT_ID).alias("obs_id"), *KEY, "row.*").select(*CURRENT_COLUMNS)


def as_history(exported: DataFrame) -> DataFrame:
    """:func:`current_exports` in the columns of the loaded history, where years are text."""
    return current_exports(exported).withColumn("ano", F.col("ano").cast("string"))


def merge_exports_into_series(lines: DataFrame, catalog: DataFrame, current_path: str, unmatched_path: str) -> DataFrame:
    """Merge the delivered exports into the current table at ``current_path``, and return
    its values with where they come from.

    The later load wins, an export at equal times, and a missing value like any
    other, so merging the same exports again changes nothing. Export rows that match no
    series go to a table at ``unmatched_path``."""
    exported = materialize(export_values(lines, catalog))
    replace_table(exported.where("serie_id IS NULL").drop("serie_id"), unmatched_path)
    merge_current_rows(current_exports(in_key_order(exported)), current_path)
    origin = F.when(F.col("obs_id") == EXPORT_ID, EXPORT).otherwise(HISTORY).alias("origem")
    current = read_current_table(lines.sparkSession, current_path, ("obs_id", "valor", "carregado_em"))
    return current.select(*KEY, "valor", "carregado_em", origin)
