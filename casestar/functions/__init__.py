"""Column expressions used by the operators; all are built-in Spark functions."""

from casestar.functions.dates import (
    date_key,
    day_name,
    month_key,
    month_name,
    month_year_label,
    parse_day_first_date,
    parse_day_first_minute,
    ts_literal,
)
from casestar.functions.predicates import is_newer
from casestar.functions.text import (
    WHITE_SPACE_CLASS,
    default_if_blank,
    fold_spelling,
    fold_variant,
    is_blank,
    title_case,
    trim_spaces,
)

__all__ = [
    "WHITE_SPACE_CLASS",
    "date_key",
    "day_name",
    "default_if_blank",
    "fold_spelling",
    "fold_variant",
    "is_blank",
    "is_newer",
    "month_key",
    "month_name",
    "month_year_label",
    "parse_day_first_date",
    "parse_day_first_minute",
    "title_case",
    "trim_spaces",
    "ts_literal",
]
