"""Gold jobs: calendar, four append-only dimensions and the version-merged fact table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions import is_newer, ts_literal
from casestar.model import (
    CALENDAR_SCHEMA,
    DEFAULT_RUN_TS,
    DEMOGRAPHIC,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_UPDATE_COLUMNS,
    KEY,
    OFFENCE,
    OUTCOME,
    PARTITION_COLUMNS,
    REGION,
    VERSION,
    Dimension,
)
from casestar.operators.calendar import build_calendar, date_bounds
from casestar.operators.dimensions import extend_dimension, extend_dimensions
from casestar.operators.facts import build_fact
from casestar.operators.latest import latest_per_key
from casestar.operators.sizing import broadcast_if_small
from casestar.operators.star import sort_rows, top_k
from casestar.plans.shared import store_report
from casestar.session import new_run_folder
from casestar.sources.compaction import DEFAULT_TARGET_BYTES, compact_flat, compact_partitioned
from casestar.sources.flat import FlatTable
from casestar.sources.store import PartitionedTable, partition_filter
from casestar.sources.tables import read_current, read_fact, read_table
from casestar.sources.upsert import MergeOutcome, merge_into_table


MEMBERS_PER_FILE = 1_000_000  # new dimension members that one task writes


class GoldTables:
    """The stored star schema under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.calendar = FlatTable(spark, f"{self.root}/dim_date", CALENDAR_SCHEMA)
        self.dims = {d.name: FlatTable(spark, f"{self.root}/dim_{d.name}", d.schema) for d in DIMENSIONS}
        self.fact = PartitionedTable(spark, f"{self.root}/fact_case", FACT_SCHEMA, PARTITION_COLUMNS, key=KEY, version=VERSION)

    def ensure(self) -> None:
        """Create every missing table empty (dimensions and fact)."""
        for t in self.dims.values():
            t.create_empty()
        if not self.fact.exists():
            self.fact.create_empty()

    def seed(self, sf_dir: str, with_fact: bool = True) -> "GoldTables":
        """Start from the stored dimensions (and fact table) of an earlier load."""
        for d in DIMENSIONS:
            self.dims[d.name].replace(read_table(self.spark, sf_dir, d.table).select(*d.schema.fieldNames()))
        if with_fact:
            self.fact.create(read_fact(self.spark, sf_dir))
        return self


@dataclass
class GoldRun:
    """What one gold run did, with its two review reports."""

    new_members: dict[str, int]
    fact_merge: MergeOutcome
    first_demographic_members: DataFrame
    charge_month_fact_counts: DataFrame


def refresh_calendar(gold: GoldTables, current: DataFrame, some: DataFrame | None = None) -> None:
    """Replace the stored calendar with one built from the current-state rows.

    Where ``some`` of these rows are at hand, only those with dates outside
    theirs are looked for in the table.
    """
    if some is not None:
        lo, hi = date_bounds(some, ["charge_date"], ["resolution_date"]).first()
        if lo is not None:
            outside = current.filter((F.col("charge_date") < F.lit(lo)) | (F.col("charge_date") > F.lit(hi)) | (F.col("resolution_date") > F.lit(hi)))
            held = some.sparkSession.createDataFrame([(lo, hi)], "charge_date date, resolution_date date")
            current = held.unionByName(outside.select("charge_date", "resolution_date"))
    gold.calendar.replace(build_calendar(current), files=1)


def extend_stored_dimension(gold: GoldTables, current: DataFrame, dim: Dimension) -> int:
    """Append the dimension's new members to its stored table; returns how many.

    The new members are written before anything else reads the dimension, so
    a fact build sees the same keys however often its plan is evaluated.
    """
    table = gold.dims[dim.name]
    fresh = extend_dimension(table.read(), current, dim)
    fresh = fresh.cache()
    try:
        n = fresh.count()
        if n:
            table.append(fresh.coalesce(-(-n // MEMBERS_PER_FILE)))
    finally:
        fresh.unpersist()
    return n


def extend_stored_dimensions(gold: GoldTables, current: DataFrame) -> dict[str, int]:
    """Append the new members of all four dimensions in one pass over the
    current-state rows; returns how many each dimension gained."""
    fresh, cached = extend_dimensions({name: t.read() for name, t in gold.dims.items()}, current, DIMENSIONS)
    added = {}
    try:
        for d in DIMENSIONS:
            rows, n = fresh[d.name]
            added[d.name] = n
            if n:
                gold.dims[d.name].append(rows.coalesce(-(-n // MEMBERS_PER_FILE)))
    finally:
        cached.unpersist()
    return added


def changed_cases(current: DataFrame, fact: DataFrame) -> DataFrame:
    """The rows of ``current`` whose case has no fact yet or an older one.

    Only ids and versions are compared, so a small delivery costs neither
    lookups nor a shuffle of whole rows for the cases that it left alone. Rows
    without an id match no fact and stay.
    """
    known = fact.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(F.struct(VERSION)).alias("oldest"))
    cases = current.filter(F.col(KEY).isNotNull()).select(KEY, VERSION).join(known, KEY, "left")
    due = cases.filter(F.col("oldest").isNull() | is_newer(F.col(VERSION), F.col(f"oldest.{VERSION}"))).select(F.col(KEY).alias("_due")).distinct()
    due = broadcast_if_small(due)
    return current.join(due, current[KEY] == due["_due"], "left_semi").unionByName(current.filter(F.col(KEY).isNull()))


def repair_facts(gold: GoldTables, current: DataFrame, run_ts: datetime) -> int:
    """Bring stored facts in line with the current-state rows, whatever their
    versions; returns how many changed.

    Of several rows of a case the newest counts. Only partitions that a changed
    fact leaves or enters are rewritten; nothing is inserted or deleted.
    """
    gold.fact.fold_changes()
    dims = {name: t.read() for name, t in gold.dims.items()}
    right = build_fact(current.filter(F.col(KEY).isNotNull()), dims, gold.calendar.read(), run_ts)
    right = latest_per_key(right, [KEY], VERSION, [c for c in FACT_COLUMNS if c not in (KEY, VERSION)])
    values = [c for c in FACT_UPDATE_COLUMNS if c != "modified_ts"]
    right = right.select(F.col(KEY).alias("_case"), *[F.col(c).alias(f"_new_{c}") for c in values])
    stored = gold.fact.read()
    keyed = stored.filter(F.col(KEY).isNotNull())
    pairs = keyed.join(right, keyed[KEY] == right["_case"])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    # Facts of one case may differ from each other, so a changed case is taken
    # whole and its facts that are right already keep their times.
    changes = pairs.filter(~same).select("_case", *PARTITION_COLUMNS, *[f"_new_{c}" for c in values]).checkpoint()
    places = F.array(*[F.struct(*[F.col(prefix + c).alias(c) for c in PARTITION_COLUMNS]) for prefix in ("", "_new_")])
    affected = [tuple(r["place"]) for r in changes.select(F.explode(places).alias("place")).distinct().collect()]
    if not affected:
        return 0
    new = broadcast_if_small(changes.drop(*PARTITION_COLUMNS).dropDuplicates(["_case"]))
    rows = stored.filter(partition_filter(PARTITION_COLUMNS, affected))
    wrong = F.col("_case").isNotNull() & ~same
    taken = {c: F.col(f"_new_{c}") for c in values} | {"modified_ts": ts_literal(run_ts)}
    rows = rows.join(new, rows[KEY] == new["_case"], "left").select(*[
        F.when(wrong, taken[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c) for c in FACT_COLUMNS])
    gold.fact.replace_partitions(rows, affected, label=f"repair {run_ts.isoformat()}")
    return changes.count()


def charge_month_counts(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("charge_year", "charge_month").agg(F.count(F.lit(1)).alias("fact_count"))
    return sort_rows(counts, ["charge_year", "charge_month"])


def first_members(dim_df: DataFrame, key: str, k: int = 20) -> DataFrame:
    return top_k(dim_df, [key], k)


def run_gold(gold: GoldTables, current: DataFrame, run_ts: datetime, compact: bool = True,
             target_bytes: int = DEFAULT_TARGET_BYTES, changes: DataFrame | None = None, label: str | None = None,
             report: bool = True, apart: bool = False) -> GoldRun:
    """One gold run over the current-state rows, in order: replace the calendar,
    extend the four dimensions, build facts of new and newer cases against the
    stored dimensions and calendar, merge them into the fact table by version, compact, report.

    ``changes`` has all rows of ``current`` that were written since the gold
    tables last followed it. New members and facts then come from these alone;
    without it, all cases are compared with the fact table. ``label`` names the
    run in the fact table's commit notes. With ``report``, both review reports
    are computed and kept under ``reports`` beside the tables. With ``apart``, the
    fact table may keep the run's facts beside its partitions for later runs to fold in.
    """
    gold.ensure()
    refresh_calendar(gold, current, changes)
    added = extend_stored_dimensions(gold, current if changes is None else changes)
    dims = {name: t.read() for name, t in gold.dims.items()}
    gold.fact.finish_pending()
    if changes is None:
        due = changed_cases(current, gold.fact.read())
    else:  # rows without an id match no fact and are inserted in every run
        due = changes.filter(F.col(KEY).isNotNull()).unionByName(current.filter(F.col(KEY).isNull()))
    facts = build_fact(due, dims, gold.calendar.read(), run_ts)
    outcome = merge_into_table(gold.fact, facts, key="case_id", version="source_modified_ts",
                               update_columns=FACT_UPDATE_COLUMNS, run_ts=run_ts, label=label or f"gold {run_ts.isoformat()}", apart=apart)
    if compact:
        compact_flat(gold.calendar, target_bytes)
        for t in gold.dims.values():
            compact_flat(t, target_bytes)
        compact_partitioned(gold.fact, target_bytes)
    members, counts = first_members(gold.dims[DEMOGRAPHIC.name].read(), DEMOGRAPHIC.key), charge_month_counts(gold.fact.read())
    if report:
        members = store_report(members, f"{gold.root}/reports", "first_demographic_members", run_ts)
        counts = store_report(counts, f"{gold.root}/reports", "charge_month_fact_counts", run_ts)
    return GoldRun(new_members=added, fact_merge=outcome, first_demographic_members=members, charge_month_fact_counts=counts)


# -- jobs ------------------------------------------------------------------
def refresh_date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and replace the stored calendar: one row per day from the earliest
    charge date to the latest charge or resolution date."""
    gold = GoldTables(spark, f"{new_run_folder(spark, 'refresh_date_dimension')}/gold")
    refresh_calendar(gold, read_current(spark, sf_dir))
    return gold.calendar.read()


def _extend(spark: SparkSession, sf_dir: str, dim: Dimension) -> DataFrame:
    gold = GoldTables(spark, f"{new_run_folder(spark, 'extend_' + dim.name)}/gold")
    table = gold.dims[dim.name]
    table.replace(read_table(spark, sf_dir, dim.table).select(*dim.schema.fieldNames()))
    extend_stored_dimension(gold, read_current(spark, sf_dir), dim)
    return table.read()


def extend_offence_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append unseen non-blank offence values with the next gap-free keys."""
    return _extend(spark, sf_dir, OFFENCE)


def extend_outcome_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append unseen non-blank outcome values with the next gap-free keys."""
    return _extend(spark, sf_dir, OUTCOME)


def extend_region_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append unseen non-blank region values with the next gap-free keys."""
    return _extend(spark, sf_dir, REGION)


def extend_demographic_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append unseen (age group, gender, ethnicity) combinations with the next keys."""
    return _extend(spark, sf_dir, DEMOGRAPHIC)


def build_case_fact(spark: SparkSession, sf_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Fact rows of the stored cases against the given dimensions and the
    calendar built from the cases; one fact per case row."""
    current = read_current(spark, sf_dir)
    dims = {d.name: read_table(spark, sf_dir, d.table) for d in DIMENSIONS}
    return build_fact(current, dims, build_calendar(current), run_ts)


def build_gold_star(spark: SparkSession, sf_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The gold job over the stored cases, starting from the stored dimensions and
    fact table; returns the fact table after the merge."""
    gold = GoldTables(spark, f"{new_run_folder(spark, 'build_gold_star')}/gold").seed(sf_dir)
    run_gold(gold, read_current(spark, sf_dir), run_ts)
    return gold.fact.read()


def repair_fact_keys(spark: SparkSession, sf_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Facts whose keys are missing, stale or dangling take those of the stored
    cases, against a new calendar and extended dimensions; returns the fact table."""
    gold, current = GoldTables(spark, f"{new_run_folder(spark, 'repair_fact_keys')}/gold").seed(sf_dir), read_current(spark, sf_dir)
    refresh_calendar(gold, current)
    extend_stored_dimensions(gold, current)
    repair_facts(gold, current, run_ts)
    return gold.fact.read()


def initial_gold_build(spark: SparkSession, sf_dir: str, run_ts: datetime = DEFAULT_RUN_TS, namespace: str | None = None) -> DataFrame:
    """First gold run: create the gold tables and namespace, by default one of this
    run's own, build calendar, the four dimensions from empty and the fact table;
    returns the facts."""
    from casestar.sources.catalog import register_table

    folder = new_run_folder(spark, "initial_gold_build")
    gold = GoldTables(spark, f"{folder}/gold")
    run_gold(gold, read_current(spark, sf_dir), run_ts)
    register_table(spark, namespace or f"gold_{folder.rsplit('-', 1)[1]}", "fact_case", gold.fact)
    return gold.fact.read()


def first_demographic_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty demographic members with the smallest keys; the gold review listing."""
    return first_members(read_table(spark, sf_dir, DEMOGRAPHIC.table).select(*DEMOGRAPHIC.schema.fieldNames()),
                         DEMOGRAPHIC.key)


def charge_month_fact_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts per charge year and month, NULLs first; the gold review report."""
    return charge_month_counts(read_fact(spark, sf_dir))
