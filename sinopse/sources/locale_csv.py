"""Semicolon CSV with decimal commas, as the dashboard reads it.

Numbers are written without grouping, in plain notation where that keeps every
digit and with an exponent elsewhere, so every double reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sinopse.functions import parse_decimal


def plain_decimal_text(col: Column, decimal: str = ",", col_type: str = "double") -> Column:
    """A double as decimal text with the given decimal mark.

    The shortest text of the double is expanded out of exponent form through a
    wide decimal, and trailing zeros are removed. Where the decimal has no room
    for all digits, the shortest text stays as it is.
    """
    shortest = col.cast("string")
    wide = shortest.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(wide, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    text = F.when(trimmed.try_cast(col_type).cast("string") == shortest, trimmed).otherwise(shortest)
    return F.translate(text, ".", decimal) if decimal != "." else text


def write_locale_csv(df: DataFrame, path: str, sep: str = ";", decimal: str = ",") -> None:
    """Write ``df`` as CSV text with a header, ``sep`` between fields and
    ``decimal`` as the decimal mark of floating-point columns."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = plain_decimal_text(c, decimal, field.dataType.simpleString())
        cols.append(c.cast("string").alias(field.name))
    df.select(*cols).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_locale_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    decimal_columns: Sequence[str],
    sep: str = ";",
    decimal: str = ",",
    thousands: str | None = None,
) -> DataFrame:
    """Read such CSV with a declared schema; ``decimal_columns`` are read as
    text and parsed with the decimal mark, and the mark between thousands if
    there is one (strictly: bad text raises)."""
    raw = spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
    return raw.select(
        *(parse_decimal(c, decimal, thousands).alias(c) if c in decimal_columns else F.col(c) for c in raw.columns)
    )
