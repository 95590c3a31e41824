"""Long comma-separated files: a header line, then one record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sinopse.sources.exports import EXCLUDED_FOLDER, in_folder, latest_delivery, split_fields

# Typed columns of the long population file, in output order.
POPULATION_COLUMNS = (
    ("sigla_uf", "string"),
    ("ano", "int"),
    ("populacao", "bigint"),
    ("populacao_economicamente_ativa", "bigint"),
)


def read_plain_csv_lines(
    lines: DataFrame, columns: Sequence[tuple[str, str]], sep: str = ","
) -> DataFrame:
    """Typed records from the lines of comma-separated files with a header.

    Each output column takes the field under the header of that name
    (header names trimmed and lower-cased); a missing or empty field is
    NULL. Header and records are matched per delivery in one join.
    """
    split = split_fields(lines, sep)
    header = split.where(F.col("linha") == 1).select(
        "caminho", "recebido_em", F.transform("campos", lambda n: F.lower(F.trim(n))).alias("__names")
    )
    records = split.where(F.col("linha") > 1).join(header, ["caminho", "recebido_em"])
    out = []
    for name, dtype in columns:
        pos = F.array_position("__names", name)
        text = F.when(pos > 0, F.try_element_at("campos", pos.cast("int")))
        text = F.when(text != "", text)
        out.append((text if dtype == "string" else F.trim(text).try_cast(dtype)).alias(name))
    return records.select("caminho", "linha", *out)


def read_plain_csv_exports(lines: DataFrame) -> DataFrame:
    """Population rows from the comma-separated files kept in the excluded
    folder, latest delivery per path."""
    plain = lines.where(F.col("caminho").endswith(".csv") & in_folder("caminho", EXCLUDED_FOLDER))
    return read_plain_csv_lines(latest_delivery(plain), POPULATION_COLUMNS)


def read_plain_csv(spark, path: str, schema: str | None = None) -> DataFrame:
    """Read comma-separated files with a header straight from storage, with
    a declared schema (or inferred types when none is given)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)
