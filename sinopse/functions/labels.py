"""Labels, codes and period helpers used by the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinopse.functions._cols import as_col

# Period labels: the latest year of the table and every year before it.
LATEST_LABEL = "Ano Atual"
EARLIER_LABEL = "Anos Anteriores"

# Short display names of the four national illiteracy segment series.
SEGMENT_ALIASES = {
    "homens": "Homens",
    "mulheres": "Mulheres",
    "brancos": "Brancos",
    "pretos_pardos": "Pretos e pardos",
}

# Sex code per segment; every other segment is 'A' (all).
SEX_CODES = {"homens": "H", "mulheres": "M"}
DEFAULT_SEX_CODE = "A"

# Axis offsets that place the men and women bars side by side.
AXIS_OFFSETS = {"homens": 320, "mulheres": 400}


def _lookup(mapping: Mapping[str, object]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def recode(col: Column | str, mapping: Mapping[str, object], default: object = None) -> Column:
    """Replace members by ``mapping``; members not listed get ``default``."""
    found = F.try_element_at(_lookup(mapping), as_col(col))
    return found if default is None else F.coalesce(found, F.lit(default))


def alias_members(col: Column | str, aliases: Mapping[str, str]) -> Column:
    """Short names for listed members; other members pass through."""
    c = as_col(col)
    return F.coalesce(F.try_element_at(_lookup(aliases), c), c)


def sex_code(segment: Column | str) -> Column:
    """'H' for men, 'M' for women, 'A' otherwise."""
    return recode(segment, SEX_CODES, DEFAULT_SEX_CODE)


def offset_axis(segment: Column | str, period: Column | str, offsets: Mapping[str, int] = AXIS_OFFSETS) -> Column:
    """Period shifted by the segment's offset; NULL for unlisted segments."""
    return (as_col(period) + F.try_element_at(_lookup(offsets), as_col(segment))).cast("int")


def fixed_width_label(col: Column | str, width: int | None = 50) -> Column:
    """Right-pad to ``width`` (cutting longer labels); ``None`` trims trailing spaces."""
    if width is None:
        return F.rtrim(as_col(col))
    return F.rpad(F.rtrim(as_col(col)), width, " ")


def trim_label(col: Column | str) -> Column:
    """Label with trailing padding removed."""
    return F.rtrim(as_col(col))


def period_to_date(year: Column | str) -> Column:
    """Reference date of a year: 1 January."""
    return F.make_date(as_col(year).cast("int"), F.lit(1), F.lit(1))


def label_period(period: Column | str, latest: Column | str) -> Column:
    """'Ano Atual' for the latest period, 'Anos Anteriores' otherwise
    (a NULL period counts as earlier)."""
    return F.when(as_col(period) == as_col(latest), F.lit(LATEST_LABEL)).otherwise(F.lit(EARLIER_LABEL))


def value_at_period(period: Column | str, value: Column | str, target: Column | str) -> Column:
    """The value on rows of the target period, NULL elsewhere."""
    return F.when(as_col(period) == as_col(target), as_col(value))
