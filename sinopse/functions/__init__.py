"""Column functions: each takes and returns Spark Columns."""

from sinopse.functions.formats import (
    elapsed_seconds,
    elapsed_seconds_exact,
    format_decimal_comma,
    format_hms,
    format_measure,
    format_percent,
    format_timedelta_text,
    format_trend,
)
from sinopse.functions.labels import (
    alias_members,
    fixed_width_label,
    label_period,
    offset_axis,
    period_to_date,
    recode,
    sex_code,
    trim_label,
    value_at_period,
)
from sinopse.functions.numbers import (
    absolute_impact,
    comma_to_point,
    is_number,
    parse_decimal,
    per_capita,
    percent_to_fraction,
    relative_change,
    safe_divide,
    split_by_sign,
)
from sinopse.functions.text import (
    is_all_digits,
    name_key,
    normalize_header,
    strip_accents,
    strip_bom_and_cr,
)

__all__ = [
    "absolute_impact",
    "alias_members",
    "comma_to_point",
    "elapsed_seconds",
    "elapsed_seconds_exact",
    "fixed_width_label",
    "format_decimal_comma",
    "format_hms",
    "format_measure",
    "format_percent",
    "format_timedelta_text",
    "format_trend",
    "is_all_digits",
    "is_number",
    "label_period",
    "name_key",
    "normalize_header",
    "offset_axis",
    "parse_decimal",
    "per_capita",
    "percent_to_fraction",
    "period_to_date",
    "recode",
    "relative_change",
    "safe_divide",
    "sex_code",
    "split_by_sign",
    "strip_accents",
    "strip_bom_and_cr",
    "trim_label",
    "value_at_period",
]
