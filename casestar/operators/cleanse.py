"""Rule-based cleansing of delivered rows, and the checks that find bad rows.

Cleansing never drops a row: a value that cannot be parsed becomes NULL and the
row moves on, so quality is reported and quarantined separately.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.functions import (
    default_if_blank,
    is_blank,
    parse_day_first_date,
    parse_day_first_minute,
    title_case,
    trim_spaces,
)
from casestar.model import CLEAN_COLUMNS

Rule = Callable[[Column], Column]

# Per-column rules of a case row, applied to the raw text.
CASE_RULES: Mapping[str, Rule] = {
    "case_id": trim_spaces,
    "region": lambda c: title_case(trim_spaces(c)),
    "offence_type": trim_spaces,
    "age_group": lambda c: default_if_blank(c, "Unknown"),
    "gender": lambda c: title_case(default_if_blank(c, "Unknown")),
    "ethnicity": lambda c: title_case(default_if_blank(c, "Unknown")),
    "outcome": lambda c: default_if_blank(c, "Open"),
    "charge_date": parse_day_first_date,
    "resolution_date": parse_day_first_date,
    "source_modified_ts": parse_day_first_minute,
}


def cleanse_records(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply one rule per column in a single projection; other columns pass through."""
    return df.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})


def cleanse_cases(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleansed case rows with ``charge_year`` and ``charge_month`` derived.

    ``keep`` names routing columns (batch, file, line) to carry after the case
    columns.
    """
    clean = cleanse_records(feed, CASE_RULES).withColumns(
        {
            "charge_year": F.year("charge_date"),
            "charge_month": F.month("charge_date"),
        }
    )
    return clean.select(*CLEAN_COLUMNS, *(keep or []))


def present(c: Column) -> Column:
    """Text that is neither NULL nor empty after trimming U+0020."""
    return ~is_blank(c)


def defect_flags(feed: DataFrame) -> DataFrame:
    """Add one boolean per defect that the loads otherwise tolerate silently.

    A value counts as missing (NULL or blank) or as bad (present but not
    parseable), never as both.
    """
    charge = parse_day_first_date(F.col("charge_date"))
    resolution = parse_day_first_date(F.col("resolution_date"))
    version = parse_day_first_minute(F.col("source_modified_ts"))
    return feed.withColumns(
        {
            "_missing_case_id": is_blank(F.col("case_id")),
            "_bad_charge_date": present(F.col("charge_date")) & charge.isNull(),
            "_bad_resolution_date": present(F.col("resolution_date")) & resolution.isNull(),
            "_missing_version": is_blank(F.col("source_modified_ts")),
            "_bad_version": present(F.col("source_modified_ts")) & version.isNull(),
            "_resolution_before_charge": F.coalesce(resolution < charge, F.lit(False)),
        }
    )


DEFECTS = [
    "missing_case_id",
    "bad_charge_date",
    "bad_resolution_date",
    "missing_version",
    "bad_version",
    "resolution_before_charge",
]


def require_parseable(feed: DataFrame) -> None:
    """Raise if any date or version of ``feed`` is present but cannot be parsed."""
    flags = ["_bad_charge_date", "_bad_resolution_date", "_bad_version"]
    bad = defect_flags(feed).filter(" or ".join(flags)).select("charge_date", "resolution_date", "source_modified_ts").limit(5).collect()
    if bad:
        raise ValueError(f"dates or versions that cannot be parsed: {[tuple(r) for r in bad]}")


def invalid_reason(feed: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a row breaks, NULL for a loadable row."""
    flagged = defect_flags(feed)
    reason = (
        F.when(F.col("_missing_case_id"), F.lit("missing_case_id"))
        .when(F.col("_bad_charge_date"), F.lit("bad_charge_date"))
        .when(F.col("_bad_resolution_date"), F.lit("bad_resolution_date"))
        .when(F.col("_bad_version"), F.lit("bad_version"))
    )
    return flagged.withColumn("reason", reason).drop(*[f"_{d}" for d in DEFECTS])
