"""Column names, types and run times of the case warehouse."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import types as T

# The ten text columns of a delivered CSV line, bound by position.
RAW_COLUMNS = [
    "case_id",
    "region",
    "offence_type",
    "age_group",
    "gender",
    "ethnicity",
    "charge_date",
    "resolution_date",
    "outcome",
    "source_modified_ts",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns that describe the delivery a feed row came from.
FEED_ROUTING = ["batch_id", "folder", "file_name", "line_no"]

KEY = "case_id"
VERSION = "source_modified_ts"
PARTITION_COLUMNS = ["charge_year", "charge_month"]

# Cleansed, typed columns of a case row (before audit columns).
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("offence_type", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("ethnicity", T.StringType(), True),
        T.StructField("charge_date", T.DateType(), True),
        T.StructField("resolution_date", T.DateType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("source_modified_ts", T.TimestampType(), True),
        T.StructField("charge_year", T.IntegerType(), True),
        T.StructField("charge_month", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

AUDIT_COLUMNS = ["created_ts", "modified_ts"]

# The current-state (silver) table.
CURRENT_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [
        T.StructField("created_ts", T.TimestampType(), True),
        T.StructField("modified_ts", T.TimestampType(), True),
    ]
)
CURRENT_COLUMNS = CURRENT_SCHEMA.fieldNames()

# Columns an accepted newer version overwrites in the current-state table.
# Ethnicity keeps the value of the first insert; case_id and created_ts never change.
CURRENT_UPDATE_COLUMNS = [
    "region",
    "offence_type",
    "age_group",
    "gender",
    "outcome",
    "charge_date",
    "resolution_date",
    "source_modified_ts",
    "charge_year",
    "charge_month",
]

# Columns compared when two rows carry the same version.
CONTENT_COLUMNS = [
    "region",
    "offence_type",
    "age_group",
    "gender",
    "outcome",
    "charge_date",
    "resolution_date",
]

# Tie-break order for rows of one case with equal versions.
TIE_BREAK_COLUMNS = [
    "region",
    "offence_type",
    "age_group",
    "gender",
    "ethnicity",
    "charge_date",
    "resolution_date",
    "outcome",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.StringType(), True),
        T.StructField("demographic_key", T.LongType(), True),
        T.StructField("offence_key", T.LongType(), True),
        T.StructField("outcome_key", T.LongType(), True),
        T.StructField("region_key", T.LongType(), True),
        T.StructField("charge_date_key", T.IntegerType(), True),
        T.StructField("resolution_date_key", T.IntegerType(), True),
        T.StructField("source_modified_ts", T.TimestampType(), True),
        T.StructField("created_ts", T.TimestampType(), True),
        T.StructField("modified_ts", T.TimestampType(), True),
        T.StructField("charge_year", T.IntegerType(), True),
        T.StructField("charge_month", T.IntegerType(), True),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
# Every fact column except case_id and created_ts is overwritten by a newer version.
FACT_UPDATE_COLUMNS = [c for c in FACT_COLUMNS if c not in ("case_id", "created_ts")]

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("month_name", T.StringType(), True),
        T.StructField("month_year_key", T.IntegerType(), True),
        T.StructField("month_year", T.StringType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("week_of_year", T.IntegerType(), True),
    ]
)


class Dimension:
    """A surrogate-key dimension: its table name, key column and value columns."""

    def __init__(self, name: str, table: str, key: str, values: list[str], skip_blank: bool):
        self.name = name
        self.table = table
        self.key = key
        self.values = values
        # Single-value dimensions ignore NULL and '' values; the demographic
        # dimension takes every observed combination.
        self.skip_blank = skip_blank

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, T.LongType(), True)]
            + [T.StructField(v, T.StringType(), True) for v in self.values]
        )


OFFENCE = Dimension("offence", "offence_members", "offence_key", ["offence_type"], True)
OUTCOME = Dimension("outcome", "outcome_members", "outcome_key", ["outcome"], True)
REGION = Dimension("region", "region_members", "region_key", ["region"], True)
DEMOGRAPHIC = Dimension(
    "demographic",
    "demographic_members",
    "demographic_key",
    ["age_group", "gender", "ethnicity"],
    False,
)
DIMENSIONS = [OFFENCE, OUTCOME, REGION, DEMOGRAPHIC]

UTC = timezone.utc
# Run time of a first silver load and of a later incremental load.
INITIAL_RUN_TS = datetime(2025, 2, 1, 2, 0, tzinfo=UTC)
DEFAULT_RUN_TS = datetime(2025, 3, 1, 2, 0, tzinfo=UTC)
# Delivery 1 is January 2025; delivery b is the b-th month from then on.
FIRST_BATCH_MONTH = date(2025, 1, 1)
LAST_BATCH = 24


def batch_run_ts(batch_id: int) -> datetime:
    """02:00 UTC on the first day of the month after the delivery's month."""
    months = FIRST_BATCH_MONTH.year * 12 + (FIRST_BATCH_MONTH.month - 1) + batch_id
    return datetime(months // 12, months % 12 + 1, 1, 2, 0, tzinfo=UTC)
