"""Text rules of the cleansing step and the folds used by the spelling reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020; tabs and no-break spaces stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower the rest."""
    return F.initcap(c)


def is_blank(c: Column) -> Column:
    """NULL, or empty once U+0020 is trimmed."""
    t = F.trim(c)
    return t.isNull() | (t == F.lit(""))


def default_if_blank(c: Column, default: str) -> Column:
    """Trimmed text, or ``default`` when that is NULL or empty."""
    t = F.trim(c)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(default)).otherwise(t)


def fold_spelling(c: Column) -> Column:
    """Lower-case with every white-space character and underscore removed."""
    return F.regexp_replace(F.lower(c), WHITE_SPACE_CLASS + "|_", "")


def fold_variant(c: Column) -> Column:
    """Lower-case with leading and trailing white space removed."""
    edge = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(F.lower(c), edge, "")
