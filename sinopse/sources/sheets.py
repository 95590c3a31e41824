"""Workbooks delivered as cells: one row per non-empty cell with the
workbook (``arquivo``), sheet (``planilha``), 1-based ``linha`` and
``coluna`` and the cell text (``texto``).

Row 1 of the data sheet is the header. Rows are rebuilt by joining every
cell to its column's header name and pivoting the fixed list of target
columns in one grouping per (workbook, row); column order in a workbook
does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.functions import is_number, normalize_header

DATA_SHEET = "Planilha1"

# Target columns of the GDP-per-head workbooks and their types.
SHEET_COLUMNS = (
    ("sigla", "string"),
    ("codigo", "bigint"),
    ("estado", "string"),
    ("regiao", "string"),
    ("ano", "int"),
    ("valor", "double"),
    ("observacao", "string"),
)
REQUIRED_COLUMNS = ("sigla", "ano", "valor")

_INTEGER = r"^[+-]?[0-9]+$"


def sheet_headers(cells: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """(arquivo, coluna, nome): normalised header names of the data sheet."""
    return cells.where((F.col("planilha") == sheet) & (F.col("linha") == 1)).select(
        "arquivo", "coluna", normalize_header("texto").alias("nome")
    )


def named_cells(cells: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Data cells (row 2 on) with their column's header name."""
    data = cells.where((F.col("planilha") == sheet) & (F.col("linha") >= 2))
    return data.join(sheet_headers(cells, sheet), ["arquivo", "coluna"], "left").select(
        "arquivo", "linha", "coluna", "nome", "texto"
    )


def _typed(text, dtype: str):
    if dtype == "string":
        return text
    if dtype in ("int", "bigint"):
        t = F.trim(text)
        return F.when(t.rlike(_INTEGER), t.try_cast(dtype))
    return F.when(is_number(text, "."), F.trim(text).try_cast(dtype))


def sheet_rows(cells: DataFrame, columns: Sequence[tuple[str, str]] = SHEET_COLUMNS, sheet: str = DATA_SHEET) -> DataFrame:
    """One typed row per workbook row (2 on) that has any cell."""
    named = named_cells(cells, sheet)
    grouped = named.groupBy("arquivo", "linha").agg(
        *(F.max(F.when(F.col("nome") == name, F.col("texto"))).alias(name) for name, _ in columns)
    )
    return grouped.select("arquivo", "linha", *(_typed(F.col(n), t).alias(n) for n, t in columns))


def validate_spreadsheets(cells: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Header names, missing required columns, rows, empty and unreadable
    cells per workbook; valido when it can be loaded."""
    headers = sheet_headers(cells, sheet).where(F.col("nome") != "")
    # One row per workbook holding its header (bounded by the header width).
    per_book = headers.groupBy("arquivo").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("coluna", "nome"))), lambda s: s["nome"]).alias("colunas")
    )
    named = named_cells(cells, sheet)
    per_row = named.groupBy("arquivo", "linha").agg(
        F.max(F.when(F.col("nome") == "ano", F.col("texto"))).alias("ano"),
        F.max(F.when(F.col("nome") == "valor", F.col("texto"))).alias("valor"),
    )
    # A row lacks a cell also where its workbook lacks the column.
    per_book_rows = per_row.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        (F.count_if(F.col("ano").isNull()) + F.count_if(F.col("valor").isNull())).alias("vazias"),
        (
            F.count_if(~F.trim("ano").rlike(_INTEGER))
            + F.count_if(F.col("valor").isNotNull() & ~is_number("valor", "."))
        ).alias("invalidas"),
    )
    books = cells.where(F.col("planilha") == sheet).select("arquivo").distinct()
    report = books.join(per_book, "arquivo", "left").join(per_book_rows, "arquivo", "left")
    colunas = F.coalesce("colunas", F.array().cast("array<string>"))
    required = F.array(*(F.lit(c) for c in REQUIRED_COLUMNS))
    faltantes = F.filter(required, lambda c: ~F.array_contains(colunas, c))
    colisao = F.size(F.array_distinct(colunas)) < F.size(colunas)
    invalid = F.coalesce("invalidas", F.lit(0)).cast("long")
    return report.select(
        "arquivo",
        colunas.alias("colunas"),
        faltantes.alias("faltantes"),
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
        F.coalesce("vazias", F.lit(0)).cast("long").alias("vazias"),
        invalid.alias("invalidas"),
        colisao.alias("colisao"),
        ((F.size(faltantes) == 0) & ~colisao & (invalid == 0)).alias("valido"),
    )
