"""Display formats used by the dashboard cards and the load log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinopse.functions._cols import as_col

# Trend markers and the text shown when nothing changed.
TREND_UP = "▲ "
TREND_DOWN = "▼ "
NO_CHANGE = "No Change"


def format_decimal_comma(col: Column | str, decimals: int = 1) -> Column:
    """Round half up to ``decimals`` places and write with a decimal comma,
    without grouping: 1234.56 gives ``1234,6``. NULL stays NULL."""
    rounded = F.round(as_col(col), decimals)
    return F.when(rounded.isNotNull(), F.translate(F.format_string(f"%.{decimals}f", rounded), ".", ","))


def format_percent(col: Column | str, decimals: int = 1) -> Column:
    """A fraction as a percentage with a decimal comma: 0.0357 gives ``3,6%``."""
    return F.concat(format_decimal_comma(as_col(col) * 100, decimals), F.lit("%"))


def format_trend(col: Column | str, decimals: int = 1) -> Column:
    """Relative change as ``▲ 1,2%`` / ``▼ 1,2%`` with no minus sign,
    ``No Change`` for zero and NULL for NULL."""
    c = as_col(col)
    magnitude = F.concat(format_decimal_comma(F.abs(c) * 100, decimals), F.lit("%"))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 0, F.lit(NO_CHANGE))
        .when(c > 0, F.concat(F.lit(TREND_UP), magnitude))
        .otherwise(F.concat(F.lit(TREND_DOWN), magnitude))
    )


def format_measure(col: Column | str, decimals: int = 0, percent: bool = False) -> Column:
    """Percent with a decimal comma, or a number rounded with no grouping."""
    if percent:
        return format_percent(col, decimals)
    if decimals == 0:
        return F.round(as_col(col), 0).cast("long").cast("string")
    return format_decimal_comma(col, decimals)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two times without zone. The session's time zone and
    its clock changes play no part."""
    span = as_col(end).cast("timestamp_ntz") - as_col(start).cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), span) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, the fraction cut off (toward zero)."""
    return (elapsed_micros(start, end) / F.lit(1_000_000)).cast("long")


def elapsed_seconds_exact(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end with microseconds as a fraction."""
    return elapsed_micros(start, end) / F.lit(1_000_000.0)


def format_hms(seconds: Column | str) -> Column:
    """Whole seconds as ``H:MM:SS``; hours keep counting past 24."""
    s = as_col(seconds)
    text = F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor(s % 3600 / 60), s % 60)
    return F.when(s.isNotNull(), text)


def format_timedelta_text(seconds: Column | str) -> Column:
    """Whole non-negative seconds written as Python writes a time delta:
    ``H:MM:SS`` below a day, ``N day, H:MM:SS`` / ``N days, H:MM:SS`` after."""
    s = as_col(seconds)
    days = F.floor(s / 86400)
    rest = format_hms(s % 86400)
    return (
        F.when(days == 0, rest)
        .when(days == 1, F.concat(F.lit("1 day, "), rest))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, "), rest))
    )
