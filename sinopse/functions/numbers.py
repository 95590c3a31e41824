"""Number parsing and arithmetic over Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinopse.functions._cols import as_col

#: Decimal text, optionally with an exponent. A plain cast would also take Java's
#: number literals, such as "12d" and "0x1p3".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def comma_to_point(col: Column | str) -> Column:
    """Decimal comma to decimal point, nothing else changed."""
    return F.translate(as_col(col), ",", ".")


def parse_decimal(
    col: Column | str, decimal: str = ",", thousands: str | None = None, strict: bool = True
) -> Column:
    """Parse locale-formatted numeric text into a double.

    With ``thousands`` the digits are plain or in groups of three parted by that
    mark, so "1.5" is no number where "." marks thousands. With ``strict`` a bad
    value raises; otherwise it gives NULL. Empty text is NULL either way, and the
    names that Spark writes for NaN and the infinities are read back.
    """
    c = as_col(col)
    text = F.replace(c, F.lit(thousands), F.lit("")) if thousands else c
    if decimal != ".":
        text = F.translate(text, decimal, ".")
    if thousands:
        readable = c.rlike(_grouped_number(decimal, thousands))
    else:
        readable = text.rlike(NUMBER) | text.isin("NaN", "Infinity", "-Infinity")
    value = F.when(c.isNull() | (F.trim(c) == ""), None).when(readable, F.trim(text).try_cast("double"))
    return value.otherwise(F.raise_error(F.concat(F.lit("not a number: "), c))) if strict else value


def is_number(col: Column | str, decimal: str = ",") -> Column:
    """True when non-empty text reads as a number once ``decimal`` becomes a point."""
    c = as_col(col)
    text = F.translate(c, decimal, ".") if decimal != "." else c
    return F.coalesce(text.rlike(NUMBER), F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL, not an error, for a zero or NULL divisor."""
    return F.try_divide(as_col(numerator), as_col(denominator))


def percent_to_fraction(col: Column | str) -> Column:
    """A percentage (0-100) as a fraction (0-1)."""
    return as_col(col) / F.lit(100.0)


def per_capita(value: Column | str, population: Column | str) -> Column:
    """Value per inhabitant; NULL for a zero or NULL population."""
    return safe_divide(value, population)


def absolute_impact(index: Column | str, population: Column | str) -> Column:
    """An index scaled by population, e.g. Gini times population."""
    return as_col(index) * as_col(population)


def split_by_sign(col: Column | str) -> tuple[Column, Column]:
    """Two columns: the value when >= 0 (rise) and when < 0 (fall), else NULL."""
    c = as_col(col)
    return F.when(c >= 0, c), F.when(c < 0, c)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous, NULL when either is NULL or previous is 0."""
    return safe_divide(as_col(current) - as_col(previous), previous)


def _grouped_number(decimal: str, thousands: str) -> str:
    point, mark = _regex_escape(decimal), _regex_escape(thousands)
    return rf"^ *-?([0-9]+|[1-9][0-9]{{0,2}}({mark}[0-9]{{3}})+)({point}[0-9]+)? *$"


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
