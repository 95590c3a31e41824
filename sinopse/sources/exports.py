"""Wide CSV exports delivered as text lines.

Each row of the input is one line of one delivery of one file:
``caminho`` (path), ``linha`` (1-based line number), ``conteudo`` (text) and
``recebido_em`` (delivery time). A wide export has a title on line 1, a
header on line 2 (three id columns, then one column per year, then an empty
column left by the trailing ';'), and one data line per place after that.

Every file is handled by the same distributed plan: headers are parsed into
arrays of (position, name), joined to their data lines by path and the year
cells are exploded into tidy rows. Nothing is collected to the driver and
no per-file plan is built, so the number of files does not change the
number of Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinopse.functions import is_number, normalize_header, strip_bom_and_cr
from sinopse.session import checkpoint_root

# Folder of one-off long files that the wide loader leaves out.
EXCLUDED_FOLDER = "Bases Pontuais"
WIDE_SUFFIX = ".csv"
FIELD_SEPARATOR = ";"
TITLE_LINE, HEADER_LINE, FIRST_DATA_LINE = 1, 2, 3

TIDY_COLUMNS = ("tabela", "sigla", "codigo", "local", "ano", "valor", "data_carga")

_DIGITS = "^[0-9]+$"


def file_name(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def in_folder(path: Column | str, folder: str) -> Column:
    """True when any folder of the path (not the file name) is ``folder``."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    return F.array_contains(F.slice(parts, F.lit(1), F.size(parts) - 1), folder)


def table_name(path: Column | str, suffix: str = WIDE_SUFFIX) -> Column:
    """File name without its suffix: the tidy table a file loads into."""
    name = file_name(path)
    return F.substring(name, F.lit(1), F.length(name) - len(suffix))


def is_wide_export(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(WIDE_SUFFIX) & ~in_folder(p, EXCLUDED_FOLDER)


def discover_sources(lines: DataFrame) -> DataFrame:
    """Every delivered path with its table name, whether the wide loader
    takes it (and why not), its number of deliveries and the latest one."""
    per_path = lines.groupBy("caminho").agg(
        F.count_distinct("recebido_em").alias("entregas"), F.max("recebido_em").alias("ultima_entrega")
    )
    excluded = in_folder("caminho", EXCLUDED_FOLDER)
    included = F.col("caminho").endswith(WIDE_SUFFIX) & ~excluded
    reason = F.when(included, "ok").when(excluded, "pasta_excluida").otherwise("extensao")
    return per_path.select(
        "caminho",
        file_name("caminho").alias("arquivo"),
        F.when(included, table_name("caminho")).alias("tabela"),
        included.alias("incluido"),
        reason.alias("motivo"),
        "entregas",
        "ultima_entrega",
    )


def latest_delivery(lines: DataFrame) -> DataFrame:
    """Only the lines of each path's latest delivery."""
    latest = lines.groupBy("caminho").agg(F.max("recebido_em").alias("recebido_em"))
    return lines.join(latest, ["caminho", "recebido_em"], "left_semi")


def split_fields(lines: DataFrame, sep: str = FIELD_SEPARATOR, name: str = "campos") -> DataFrame:
    """Add the line's fields: BOM and carriage return removed, split on
    ``sep`` keeping empty fields."""
    return lines.withColumn(name, F.split(strip_bom_and_cr("conteudo"), _regex_literal(sep), -1))


def drop_trailing_empty(fields: Column) -> Column:
    """Drop the final field when it is empty (lines end with the separator)."""
    n = F.size(fields)
    return F.when((n > 0) & (F.element_at(fields, -1) == ""), F.slice(fields, F.lit(1), n - 1)).otherwise(fields)


def current_wide_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of every included wide export, split."""
    return split_fields(latest_delivery(lines.where(is_wide_export("caminho"))))


def read_titled_csv(lines: DataFrame) -> DataFrame:
    """Data lines (3 and later) of the current wide exports as field lists."""
    data = current_wide_lines(lines).where(F.col("linha") >= FIRST_DATA_LINE)
    return data.select("caminho", "linha", drop_trailing_empty(F.col("campos")).alias("campos"))


def parse_headers(split_lines: DataFrame) -> DataFrame:
    """One row per (caminho, recebido_em) delivery with its parsed header.

    ``nomes`` keeps every normalised name at its position (so data fields
    line up); ``colunas_ano`` lists (pos, ano) of the all-digit names;
    ``ids`` and ``anos`` are the non-empty id names and the sorted years.
    """
    header = split_lines.where(F.col("linha") == HEADER_LINE)
    names = F.transform("campos", lambda n: normalize_header(n))
    indexed = F.transform(names, lambda n, i: F.struct((i + 1).alias("pos"), n.alias("nome")))
    year_cols = F.transform(
        F.filter(indexed, lambda s: s["nome"].rlike(_DIGITS)),
        lambda s: F.struct(s["pos"].alias("pos"), s["nome"].try_cast("int").alias("ano")),
    )
    id_cols = F.filter(indexed, lambda s: (s["nome"] != "") & ~s["nome"].rlike(_DIGITS))
    non_empty = F.filter(names, lambda n: n != "")
    parsed = header.select("caminho", "recebido_em", names.alias("nomes"), year_cols.alias("colunas_ano"), id_cols.alias("__ids"), non_empty.alias("__ne"))
    place = F.filter("__ids", lambda s: ~s["nome"].isin("sigla", "codigo"))
    return parsed.select(
        "caminho",
        "recebido_em",
        "nomes",
        "colunas_ano",
        F.transform("__ids", lambda s: s["nome"]).alias("ids"),
        F.array_sort(F.transform("colunas_ano", lambda s: s["ano"])).alias("anos"),
        F.try_element_at(F.transform("__ids", lambda s: s["nome"]), F.lit(3)).alias("nivel"),
        (F.size(F.array_distinct("__ne")) < F.size("__ne")).alias("colisao"),
        F.array_position("nomes", "sigla").cast("int").alias("pos_sigla"),
        F.array_position("nomes", "codigo").cast("int").alias("pos_codigo"),
        F.try_element_at(place, F.lit(1))["pos"].alias("pos_local"),
    )


def header_profile(lines: DataFrame) -> DataFrame:
    """Each current wide export's normalised header."""
    headers = parse_headers(current_wide_lines(lines))
    return headers.select("caminho", "ids", "anos", "nivel", "colisao")


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos))


def year_cells(split_lines: DataFrame, headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data line and year column of the header of the same
    delivery; a missing trailing cell is NULL. ``campo1`` and ``campo2`` are
    the line's first two fields as written; ``keep`` names extra columns of
    the lines to carry along."""
    data = split_lines.where(F.col("linha") >= FIRST_DATA_LINE)
    joined = data.join(headers, ["caminho", "recebido_em"])
    exploded = joined.select(
        "caminho",
        "recebido_em",
        "linha",
        _field(F.col("campos"), F.col("pos_sigla")).alias("sigla"),
        _field(F.col("campos"), F.col("pos_codigo")).alias("codigo"),
        _field(F.col("campos"), F.col("pos_local")).alias("local"),
        F.try_element_at("campos", F.lit(1)).alias("campo1"),
        F.try_element_at("campos", F.lit(2)).alias("campo2"),
        F.explode("colunas_ano").alias("__y"),
        "campos",
        *keep,
    )
    cell = F.try_element_at(F.col("campos"), F.col("__y.pos"))
    return exploded.select(
        "caminho", "recebido_em", "linha", "sigla", "codigo", "local", "campo1", "campo2",
        F.col("__y.ano").alias("ano"), cell.alias("celula"), *keep,
    )


def cell_is_empty(cell: Column | str = "celula") -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    return c.isNull() | (c == "")


def cell_is_invalid(cell: Column | str = "celula") -> Column:
    """Non-empty text that does not read as a number once ',' becomes '.'."""
    return ~cell_is_empty(cell) & ~is_number(cell, ",")


def check_deliveries(split_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per delivery: data lines, year cells, empty and invalid ones, header
    collision, and whether it loads (resultado) or why not (mensagem).

    Most lines of a delivery are alike in which of their fields are numbers, text or empty.
    So lines are first counted by that alone, and only these few counts meet the header and
    are moved between tasks, not the lines. No cell becomes a row."""
    delivery = ["caminho", "recebido_em"]
    headers = headers.select(*delivery, "colunas_ano", "colisao").dropDuplicates(delivery)
    is_data = F.col("linha") >= FIRST_DATA_LINE
    # For each field: whether it is a number, NULL if it is empty.
    numeric = F.transform("campos", lambda field: F.when(~cell_is_empty(field), ~cell_is_invalid(field)))
    alike = split_lines.groupBy(*delivery, is_data.alias("is_data"), F.when(is_data, numeric).alias("numeric")).agg(F.count(F.lit(1)).alias("lines"))
    cells = F.transform("colunas_ano", lambda year: F.try_element_at("numeric", year["pos"]))
    counted = alike.join(headers, delivery, "left").withColumn("cells", F.when(F.col("is_data"), cells))
    count = lambda column: F.coalesce(F.sum(F.array_size(column) * F.col("lines")), F.lit(0)).cast("long")
    report = counted.groupBy(*delivery).agg(
        F.coalesce(F.bool_or("colisao"), F.lit(False)).alias("colisao"),
        F.coalesce(F.sum(F.when(F.col("is_data"), F.col("lines"))), F.lit(0)).alias("linhas_dados"),
        count("cells").alias("celulas"),
        count(F.filter("cells", lambda number: number.isNull())).alias("vazias"),
        count(F.filter("cells", lambda number: ~number)).alias("invalidas"),
    )
    message = F.when(F.col("colisao"), F.lit("colisao de nomes no cabecalho")).when(
        F.col("invalidas") > 0, F.concat(F.lit("celulas invalidas: "), F.col("invalidas").cast("string"))
    )
    return report.withColumns(
        {"tabela": table_name("caminho"), "mensagem": message, "resultado": F.when(message.isNull(), "Sucesso").otherwise("Erro")}
    )


def validate_wide_exports(lines: DataFrame) -> DataFrame:
    """One row per current wide export: data lines, year cells, empty and
    invalid cells, header collision and whether it would load."""
    current = current_wide_lines(lines)
    return check_deliveries(current, parse_headers(current)).select(
        "caminho", "tabela", "recebido_em", "linhas_dados", "celulas", "vazias", "invalidas", "colisao", "resultado"
    )


def quarantine_bad_cells(lines: DataFrame) -> DataFrame:
    """Every non-empty year cell of the current wide exports that is not a
    number, with the line's first two fields as written."""
    current = current_wide_lines(lines)
    cells = year_cells(current, parse_headers(current)).where(cell_is_invalid("celula"))
    return cells.select(
        "caminho",
        "linha",
        "ano",
        F.col("campo1").alias("sigla"),
        F.col("campo2").alias("codigo"),
        "celula",
    )


def tidy_rows(cells: DataFrame, as_of: Column) -> DataFrame:
    """Year cells as typed rows, stamped with ``as_of``; other columns stay."""
    value = F.when(~cell_is_empty("celula"), F.translate("celula", ",", ".").try_cast("double"))
    typed = {"tabela": table_name("caminho"), "codigo": F.col("codigo").try_cast("long"), "valor": value, "data_carga": as_of}
    return cells.withColumns(typed)


def tidy_wide_rows(
    lines: DataFrame, as_of: Column | None = None, materialize: bool = False, keep_source: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Tidy rows of every current wide export that loads, and the per-file
    outcome.

    Returns ``(rows, outcomes)``. ``rows`` has one row per data line and
    year column of each loadable file, stamped with ``as_of`` (default: the
    run date); a file with a header collision or any
    invalid year cell gives no rows. When paths share a table name the
    latest delivery wins. ``outcomes`` has one row per selected path with
    tabela, resultado, a message and whether it supplies its table.

    With ``materialize`` the parsed current lines, and then the per-file
    outcomes, are checkpointed to the shared folder, so the rows, the
    outcomes and the log all read one copy instead of scanning and parsing
    the input again for each. With ``keep_source`` the rows keep the path and
    line number they come from.
    """
    current = current_wide_lines(lines)
    if materialize:
        checkpoint_root(lines.sparkSession)
        current = current.checkpoint(eager=True)
    headers = parse_headers(current)
    cells = year_cells(current, headers)
    if as_of is None:
        # Like the original loader, rows are stamped with the run date.
        as_of = F.current_date()
    outcome = check_deliveries(current, headers).select("caminho", "tabela", "recebido_em", "resultado", "mensagem")
    # One supplying path per table name: the latest delivery (then the
    # greatest path, so the choice is total).
    winner = outcome.groupBy("tabela").agg(
        F.max(F.struct("recebido_em", "caminho"))["caminho"].alias("caminho")
    ).withColumn("__winner", F.lit(True))
    outcome = outcome.join(winner, ["tabela", "caminho"], "left").withColumn(
        "fornece", F.coalesce("__winner", F.lit(False))
    ).drop("__winner")
    if materialize:
        # One row per file, but counting invalid cells parses every line;
        # the write, the log and the caller all read this one copy.
        outcome = outcome.checkpoint(eager=True)
    loadable = outcome.where((F.col("resultado") == "Sucesso") & F.col("fornece")).select("caminho")
    source = ("caminho", "linha") if keep_source else ()
    return tidy_rows(cells.join(loadable, "caminho", "left_semi"), as_of).select(*TIDY_COLUMNS, *source), outcome


def delivery_diff(lines: DataFrame) -> DataFrame:
    """Cells that changed between the last two deliveries of each path
    delivered more than once, matched by codigo and year."""
    wide = lines.where(is_wide_export("caminho"))
    deliveries = wide.groupBy("caminho", "recebido_em").agg(F.count(F.lit(1)).alias("__n"))
    # The two latest delivery times per path, by aggregation (no window).
    last = deliveries.groupBy("caminho").agg(F.max("recebido_em").alias("__last"))
    prev = deliveries.join(last, "caminho").where(F.col("recebido_em") < F.col("__last")).groupBy("caminho").agg(
        F.max("recebido_em").alias("__prev")
    )
    pairs = last.join(prev, "caminho")
    tagged = wide.join(pairs, "caminho").where(
        (F.col("recebido_em") == F.col("__last")) | (F.col("recebido_em") == F.col("__prev"))
    ).select("caminho", "recebido_em", "linha", "conteudo", (F.col("recebido_em") == F.col("__last")).alias("__is_last"))
    split = split_fields(tagged)
    cells = year_cells(split, parse_headers(split), keep=("__is_last",))
    # Of lines that repeat a codigo within one delivery, the last one counts.
    both = cells.groupBy("caminho", F.trim("codigo").alias("codigo"), "ano").agg(
        F.max_by("celula", F.when(~F.col("__is_last"), F.col("linha"))).alias("anterior"),
        F.max_by("celula", F.when(F.col("__is_last"), F.col("linha"))).alias("atual"),
    )
    return both.where(~F.col("anterior").eqNullSafe(F.col("atual")))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
