"""Loaders: wide exports, the long population file and the GDP workbooks
into tidy tables, each load recorded in the load log.

A failure anywhere in a load, from reading its input to writing its table, is
logged; the table keeps its previous rows and the run carries on.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.functions import parse_decimal
from sinopse.operators.reshape import conform_columns
from sinopse.session import materialize
from sinopse.sources import loadlog
from sinopse.sources.exports import (
    cell_is_empty,
    current_wide_lines,
    discover_sources,
    parse_headers,
    table_name,
    tidy_wide_rows,
    validate_wide_exports,
    year_cells,
)
from sinopse.sources.sheets import sheet_rows
from sinopse.sources.tables_io import read_replaced, read_tidy_tables, replace_table, replace_tables

#: Log name of a wide load that fails before its files are known.
WIDE_LOAD = "exportacoes_largas"
POPULATION_TABLE = "tb_populacao"
SHEETS_TABLE = "tb_pib_per_capita_planilhas"

# Long population file: source columns renamed to the tidy names, and the
# source columns dropped.
POPULATION_RENAME = {"sigla_uf": "sigla", "populacao": "valor"}
POPULATION_DROP = ("populacao_economicamente_ativa", "registro_id")


def ingest_wide_exports(
    lines: DataFrame, tidy_path: str, log_path: str, as_of: Column | None = None
) -> DataFrame:
    """Load every current wide export into its tidy table and log each file.

    Returns the per-file outcomes as logged (caminho, tabela, resultado,
    mensagem, fornece). Tables whose file fails keep their previous rows. A load
    that fails as a whole gives every file that error, or has a single outcome
    under the name ``WIDE_LOAD`` if no files were found out by then.
    """
    start, t0 = loadlog.utc_now(), time.monotonic()
    outcomes = None
    try:
        tidy, outcomes = tidy_wide_rows(lines, as_of, materialize=True)
        replace_tables(tidy, outcomes.where((F.col("resultado") == loadlog.SUCCESS) & F.col("fornece")), tidy_path)
    except Exception as exc:  # logged for every file, the run goes on
        if outcomes is None:
            names = [F.lit(None).cast("string").alias("caminho"), F.lit(WIDE_LOAD).alias("tabela")]
            outcomes = lines.sparkSession.range(1).select(
                *names, F.lit(None).cast("string").alias("mensagem"), F.lit(True).alias("fornece")
            )
        outcomes = outcomes.withColumns(
            {"resultado": F.lit(loadlog.ERROR), "mensagem": F.coalesce("mensagem", F.lit(str(exc)))}
        )
    logged = outcomes.select(F.col("tabela").alias("nm_base"), "resultado", "mensagem")
    loadlog.append_log(loadlog.log_entries(logged, start, start + loadlog.elapsed(t0)), log_path)
    return outcomes.select("caminho", "tabela", "resultado", "mensagem", "fornece")


def restart_plan(lines: DataFrame, load_log: DataFrame) -> DataFrame:
    """Which tidy tables must be loaded again: those never loaded with
    success, or whose latest success is older than their latest delivery."""
    sources = discover_sources(lines).where(F.col("incluido"))
    delivered = sources.groupBy("tabela").agg(F.max("ultima_entrega").alias("ultima_entrega"))
    loaded = load_log.where(F.col("resultado") == loadlog.SUCCESS).groupBy("nm_base").agg(
        F.max("dt_fim_carga").alias("ultimo_sucesso")
    )
    plan = delivered.join(loaded, delivered["tabela"] == loaded["nm_base"], "left")
    return plan.select(
        "tabela",
        "ultima_entrega",
        "ultimo_sucesso",
        (F.col("ultimo_sucesso").isNull() | (F.col("ultimo_sucesso") < F.col("ultima_entrega"))).alias("recarregar"),
    )


def restart_wide_ingest(
    lines: DataFrame, earlier_log: DataFrame, tidy_path: str, log_path: str, as_of: Column | None = None
) -> DataFrame:
    """Reload only the tables the restart plan marks, and return the plan.

    The plan follows both ``earlier_log`` and the log at ``log_path``. A table that
    failed there after its latest delivery stays marked, but isn't tried again
    before something new arrives; with nothing to load, nothing is logged."""
    columns = ("nm_base", "resultado", "dt_fim_carga")
    own = loadlog.read_log(lines.sparkSession, log_path).select(*columns)
    plan = materialize(restart_plan(lines, earlier_log.select(*columns).unionByName(own)))
    tried = own.groupBy(F.col("nm_base").alias("tabela")).agg(F.max("dt_fim_carga").alias("tentativa"))
    new = F.col("tentativa").isNull() | (F.col("tentativa") < F.col("ultima_entrega"))
    marked = materialize(plan.where("recarregar").join(tried, "tabela", "left").where(new).select("tabela"))
    if not marked.isEmpty():
        todo = lines.where(F.col("caminho").endswith(".csv")).withColumn("tabela", table_name("caminho"))
        ingest_wide_exports(todo.join(marked, "tabela", "left_semi").drop("tabela"), tidy_path, log_path, as_of)
    return plan


def recover_rejected_exports(
    lines: DataFrame, tidy_path: str, unreadable_path: str, log_path: str, as_of: Column | None = None
) -> DataFrame:
    """Load the wide exports that are rejected for unreadable numbers.

    Their year cells are read as the dashboard reads them, with '.' between
    thousands. Cells that still can't be read become NULL, are marked ilegivel and
    also go to a table of their own. Returns all rows, with their path. Where files
    share a name, the latest delivery supplies the tidy table."""
    spark = lines.sparkSession

    def load() -> None:
        report = validate_wide_exports(lines).where((F.col("resultado") == loadlog.ERROR) & ~F.col("colisao"))
        rejected.append(materialize(report.select("caminho", "tabela", "recebido_em")))
        current = current_wide_lines(lines).join(rejected[0], "caminho", "left_semi")
        value = parse_decimal("celula", thousands=".", strict=False)
        rows = year_cells(current, parse_headers(current)).select(
            "caminho",
            table_name("caminho").alias("tabela"),
            "sigla",
            F.col("codigo").try_cast("long").alias("codigo"),
            "local",
            "ano",
            value.alias("valor"),
            (F.current_date() if as_of is None else as_of).alias("data_carga"),
            (value.isNull() & ~cell_is_empty(F.trim("celula"))).alias("ilegivel"),
            "linha",
            "celula",
        )
        found.append(materialize(rows))
        supplying = rejected[0].groupBy("tabela").agg(F.max(F.struct("recebido_em", "caminho")).alias("last")).select("last.caminho")
        tidy = found[0].join(supplying, "caminho", "left_semi").drop("caminho", "ilegivel", "linha", "celula")
        replace_tables(tidy, rejected[0], tidy_path)
        replace_table(found[0].where("ilegivel").select("caminho", "linha", "ano", "sigla", "codigo", "celula"), unreadable_path)

    rejected, found = [], []
    start, t0, error = loadlog.utc_now(), time.monotonic(), None
    try:
        load()
    except Exception as exc:  # logged for every file before it is raised
        error = exc
    files = rejected[0] if rejected else spark.range(1).select(F.lit(WIDE_LOAD).alias("tabela"))
    outcome = files.select(
        F.col("tabela").alias("nm_base"),
        F.lit(loadlog.ERROR if error else loadlog.SUCCESS).alias("resultado"),
        F.lit(str(error) if error else None).alias("mensagem"),
    )
    loadlog.append_log(loadlog.log_entries(outcome, start, start + loadlog.elapsed(t0)), log_path)
    if error:
        raise error
    return found[0].drop("linha", "celula")


def conformed_population(counts: DataFrame) -> DataFrame:
    conformed = conform_columns(counts, POPULATION_RENAME, POPULATION_DROP)
    return conformed.select(
        F.col("sigla").cast("string"), F.col("codigo_municipio").cast("long"), F.col("ano").cast("int"), F.col("valor").cast("long")
    )


def ingest_long_population(counts: DataFrame, target_path: str, log_path: str) -> tuple[str, str | None]:
    """Replace the conformed population table and log the outcome."""
    spark = counts.sparkSession
    return loadlog.timed_load(
        spark, POPULATION_TABLE, lambda: replace_table(conformed_population(counts), target_path), log_path
    )


def ingest_spreadsheets(cells: DataFrame, target_path: str, log_path: str) -> tuple[str, str | None]:
    """Replace the workbook table with the rows of every workbook's data
    sheet, and log the outcome for the table and for each workbook."""
    books = cells.select(F.col("arquivo").alias("nm_base")).distinct() if "arquivo" in cells.columns else None
    return loadlog.timed_load(
        cells.sparkSession, SHEETS_TABLE, lambda: replace_table(sheet_rows(cells), target_path), log_path, books
    )


def run_full_load(
    lines: DataFrame,
    counts: DataFrame,
    cells: DataFrame,
    out_dir: str,
    log_path: str,
    as_of: Column | None = None,
) -> DataFrame:
    """One loader run: wide exports, the long population file and the GDP
    workbooks. Returns one row per target table with its outcome and the
    rows this run wrote to it (0 on error)."""
    spark = lines.sparkSession
    tidy_path = f"{out_dir}/tidy"
    outcomes = ingest_wide_exports(lines, tidy_path, log_path, as_of).where("fornece")
    loaded = F.col("resultado") == loadlog.SUCCESS
    wide = outcomes.select("tabela", F.lit("csv_largo").alias("fonte"), "resultado")
    if outcomes.where(loaded).isEmpty():
        wide = wide.withColumn("linhas", F.lit(0).cast("long"))
    else:
        written = read_tidy_tables(spark, tidy_path).groupBy("tabela").agg(F.count(F.lit(1)).alias("n"))
        linhas = F.when(loaded, F.coalesce("n", F.lit(0))).otherwise(0).cast("long")
        wide = wide.join(written, "tabela", "left").withColumn("linhas", linhas).drop("n")

    others = []
    for name, source, ingest, table in (
        (POPULATION_TABLE, "csv_longo", ingest_long_population, counts),
        (SHEETS_TABLE, "planilha", ingest_spreadsheets, cells),
    ):
        result, _ = ingest(table, f"{out_dir}/{name}", log_path)
        rows = read_replaced(spark, f"{out_dir}/{name}").count() if result == loadlog.SUCCESS else 0
        others.append((name, source, result, rows))
    return wide.unionByName(spark.createDataFrame(others, "tabela string, fonte string, resultado string, linhas bigint"))
