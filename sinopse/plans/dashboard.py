"""The whole dashboard in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sinopse.operators.current import current_observations
from sinopse.plans import kpi, states, timelines
from sinopse.plans.merging import as_history, export_values
from sinopse.session import materialize
from sinopse.sources.tables_io import read_replaced, replace_table

LEVELS = ("pais", "estado")


#: What tells one figure from another.
FIGURE = ("painel", "segmento", "codigo", "ano", "medida")


def _sheets(obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight sheets that the dashboard shows, and the latest year.

    The history is merged once, and all sheets read the merged rows, so they show the
    same state of the data. Merging is idempotent: the sheets' own merge of rows that
    are current already changes nothing."""
    # The latest year counts illiteracy at all levels, so those rows stay too.
    wanted = catalog.where(F.col("nivel").isin(*LEVELS) | (F.col("tema") == kpi.ILLITERACY))
    current = materialize(current_observations(obs, wanted).withColumn("ano", F.col("ano").cast("string")))
    sheets = {
        "kpi_national": kpi.kpi_national(current, catalog),
        "kpi_by_gender": kpi.kpi_by_gender(current, catalog),
        "kpi_by_race": kpi.kpi_by_race(current, catalog),
        "timeline_national": timelines.timeline_national(current, catalog),
        "timeline_by_gender": timelines.timeline_by_gender(current, catalog),
        "timeline_by_race": timelines.timeline_by_race(current, catalog),
        "state_heat_table": states.state_heat_table(current, catalog, territories),
        "state_comparison": states.state_comparison(current, catalog, territories),
    }
    return sheets, kpi.illiteracy_latest(current, catalog)


def _figures(sheets: dict[str, DataFrame], latest: DataFrame) -> DataFrame:
    """A row for each number of each sheet."""

    def long(name: str, sheet: DataFrame) -> DataFrame:
        measures = [field.name for field in sheet.schema if isinstance(field.dataType, DoubleType)]
        keys = {
            "painel": F.lit(name),
            "segmento": F.col("segmento") if "segmento" in sheet.columns else F.lit("total"),
            "codigo": F.col("codigo") if "codigo" in sheet.columns else F.lit(0).cast("long"),
            "ano": F.col("ano") if "ano" in sheet.columns else latest.scalar().cast("int"),
        }
        keyed = sheet.select(*(column.alias(key) for key, column in keys.items()), *measures)
        return keyed.unpivot(list(keys), measures, "medida", "valor")

    return reduce(DataFrame.unionByName, (long(name, sheet) for name, sheet in sheets.items()))


def refresh_dashboard(obs: DataFrame, catalog: DataFrame, territories: DataFrame, out_dir: str) -> DataFrame:
    """Compute the eight sheets the dashboard shows, write each as a table of its own
    under ``out_dir``, and return every figure in long form."""
    sheets, latest = _sheets(obs, catalog, territories)
    for name, sheet in sheets.items():
        replace_table(sheet, f"{out_dir}/{name}")
    return _figures({name: read_replaced(obs.sparkSession, f"{out_dir}/{name}") for name in sheets}, latest)


def preview_delivery_impact(lines: DataFrame, obs: DataFrame, catalog: DataFrame, territories: DataFrame) -> DataFrame:
    """The dashboard figures that accepting the delivered exports would change.

    All figures are worked out from the history alone (antes), and from the history
    with the exports merged in (depois). situacao is nova for a figure that exists only
    after, retirada for one that exists only before, and alterada otherwise. Numbers
    within a billionth of each other are the same. No stored table is touched."""
    merged = obs.unionByName(as_history(materialize(export_values(lines, catalog))))
    sides = [_figures(*_sheets(rows, catalog, territories)).withColumn("after", F.lit(after)) for after, rows in enumerate((obs, merged))]
    antes, depois = (F.max(F.when(F.col("after") == after, F.col("valor"))).alias(name) for after, name in enumerate(("antes", "depois")))
    both = sides[0].unionByName(sides[1]).groupBy(*FIGURE).agg(antes, depois, F.min("after").alias("first"), F.max("after").alias("last"))
    state = F.when(F.col("first") == 1, "nova").when(F.col("last") == 0, "retirada").otherwise("alterada")
    close = F.abs(F.col("antes") - F.col("depois")) <= 1e-9 * F.greatest(F.abs("antes"), F.abs("depois"))
    same = (F.col("first") < F.col("last")) & F.coalesce(close, F.col("antes").isNull() & F.col("depois").isNull())
    return both.where(~same).select(*FIGURE, state.alias("situacao"), "antes", "depois")
