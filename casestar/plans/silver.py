"""Silver jobs: cleanse a delivery, keep each case's newest row, merge by version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.model import (
    CLEAN_COLUMNS,
    CONTENT_COLUMNS,
    CURRENT_COLUMNS,
    CURRENT_SCHEMA,
    CURRENT_UPDATE_COLUMNS,
    DEFAULT_RUN_TS,
    INITIAL_RUN_TS,
    KEY,
    PARTITION_COLUMNS,
    RAW_COLUMNS,
    TIE_BREAK_COLUMNS,
    VERSION,
)
from casestar.functions import ts_literal
from casestar.operators.cleanse import cleanse_cases, invalid_reason, require_parseable
from casestar.operators.latest import latest_per_key
from casestar.operators.merge import UPDATE, check_single_source_row, merge_pairs
from casestar.session import new_run_folder
from casestar.sources.store import PartitionedTable
from casestar.sources.tables import in_even_parts, read_current, read_feed
from casestar.sources.upsert import MergeOutcome, merge_into_table


# -- pure steps ------------------------------------------------------------
def cleansed_feed(feed: DataFrame) -> DataFrame:
    """Every delivered row cleansed, with batch, file and line carried."""
    return cleanse_cases(feed, keep=["batch_id", "file_name", "line_no"])


def batch_rows(feed: DataFrame, batch: int) -> DataFrame:
    """The raw rows of one delivery (the filter reaches the Parquet scan)."""
    return feed.filter(F.col("batch_id") == F.lit(batch))


def newest_rows(clean: DataFrame, by_batch: bool = True) -> DataFrame:
    """One row per (batch and) case: newest version, fixed tie-break."""
    keys = ["batch_id", KEY] if by_batch else [KEY]
    return latest_per_key(clean, keys, VERSION, TIE_BREAK_COLUMNS)


def batch_source(feed: DataFrame, batch: int, dedup: bool = True) -> DataFrame:
    """A delivery as merge source: cleansed and (normally) one row per case."""
    clean = cleanse_cases(batch_rows(feed, batch))
    if dedup:
        clean = latest_per_key(clean, [KEY], VERSION, TIE_BREAK_COLUMNS)
    return clean.select(*CLEAN_COLUMNS)


def stamp_audit(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set both audit columns to the run time, as on insert."""
    run = ts_literal(run_ts)
    return df.withColumns({"created_ts": run, "modified_ts": run}).select(*CURRENT_COLUMNS)


def current_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, CURRENT_SCHEMA, PARTITION_COLUMNS, key=KEY, version=VERSION)


def seed_current(spark: SparkSession, sf_dir: str, label: str) -> PartitionedTable:
    """A fresh stored current-state table holding the rows of ``case_current``."""
    table = current_table(spark, f"{new_run_folder(spark, label)}/silver/case_current")
    table.create(read_current(spark, sf_dir))
    return table


def merge_batch(table: PartitionedTable, source: DataFrame, run_ts: datetime, null_safe: bool = False,
                label: str = "", **kwargs) -> MergeOutcome:
    """The silver merge: ethnicity, case_id and created_ts are insert-only."""
    return merge_into_table(table, source, key=KEY, version=VERSION, update_columns=CURRENT_UPDATE_COLUMNS,
                            run_ts=run_ts, null_safe=null_safe, label=label, **kwargs)


def run_label(batch: int, run_ts: datetime) -> str:
    return f"batch={batch} run={run_ts.isoformat()}"


def apply_batch(table: PartitionedTable, feed: DataFrame, batch: int, run_ts: datetime,
                null_safe: bool = False, **kwargs) -> MergeOutcome | None:
    """Merge one delivery, first finishing any swap that an earlier run left.

    When the unfinished run was this very delivery and run time, finishing it
    completes the load and nothing is merged again (which would insert the
    NULL-key row twice). Returns None in that case.
    """
    label = run_label(batch, run_ts)
    if label in table.finish_pending():
        return None
    return merge_batch(table, batch_source(feed, batch), run_ts, null_safe=null_safe, label=label, **kwargs)


# -- jobs ------------------------------------------------------------------
def cleanse_feed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered row standardised, none dropped: trimmed, defaulted,
    title-cased, dates and versions parsed day-first (bad text becomes NULL)."""
    return cleansed_feed(read_feed(spark, sf_dir))


def latest_version_per_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery, the newest cleansed row of each case (NULL ids are one case)."""
    clean = cleanse_cases(in_even_parts(read_feed(spark, sf_dir)), keep=["batch_id"])
    return newest_rows(clean).select("batch_id", *CLEAN_COLUMNS)


def merge_decisions(spark: SparkSession, sf_dir: str, batch: int = 2) -> DataFrame:
    """What the version-gated merge does with each newest row of a delivery."""
    source = batch_source(read_feed(spark, sf_dir), batch)
    pairs = merge_pairs(read_current(spark, sf_dir), source, key=KEY, version=VERSION)
    return pairs.select(
        KEY,
        F.col(VERSION).alias("source_version"),
        F.col("_target_version").alias("target_version"),
        F.col("_decision").alias("decision"),
    )


def newer_than_current(spark: SparkSession, sf_dir: str, batch: int = 2) -> DataFrame:
    """A delivery's newest rows that would replace the stored row."""
    return merge_decisions(spark, sf_dir, batch).filter(F.col("decision") == UPDATE).drop("decision")


def equal_version_conflicts(spark: SparkSession, sf_dir: str, batch: int = 2) -> DataFrame:
    """Rows ignored because their version equals the stored one although content differs."""
    source = batch_source(read_feed(spark, sf_dir), batch).filter(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    stored = read_current(spark, sf_dir).select(KEY, VERSION, *[F.col(c).alias(f"_t_{c}") for c in CONTENT_COLUMNS])
    joined = source.join(stored, [KEY, VERSION], "inner")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in CONTENT_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    out = joined.select(KEY, F.col(VERSION).alias("version"), diffs.alias("differing_columns"))
    return out.filter(F.size("differing_columns") > 0)


def stale_ethnicity_cases(spark: SparkSession, sf_dir: str, batch: int = 2) -> DataFrame:
    """Updated cases whose stored ethnicity differs from the accepted delivery's."""
    source = batch_source(read_feed(spark, sf_dir), batch)
    pairs = merge_pairs(read_current(spark, sf_dir), source, key=KEY, version=VERSION, carry=["ethnicity"])
    updates = pairs.filter(F.col("_decision") == UPDATE)
    return updates.filter(F.col("_old_ethnicity") != F.col("ethnicity")).select(
        KEY, F.col("_old_ethnicity").alias("stored_ethnicity"), F.col("ethnicity").alias("delivered_ethnicity")
    )


def upsert_current_cases(spark: SparkSession, sf_dir: str, batch: int = 2,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge a delivery's newest row per case into the stored current-state
    table, rewriting only the partitions it changes; returns the whole table."""
    table = seed_current(spark, sf_dir, "upsert_current_cases")
    apply_batch(table, read_feed(spark, sf_dir), batch, run_ts)
    return table.read()


def changed_case_rows(spark: SparkSession, sf_dir: str, batch: int = 2,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Change feed of one load: rows it inserted or updated, with their new values."""
    after = upsert_current_cases(spark, sf_dir, batch, run_ts)
    run = ts_literal(run_ts)
    changed = after.filter(F.col("modified_ts") == run)
    kind = F.when(F.col("created_ts") == run, F.lit("insert")).otherwise(F.lit("update"))
    return changed.withColumn("change_type", kind)


def partition_moves(spark: SparkSession, sf_dir: str, batch: int = 1) -> DataFrame:
    """Stored cases that the merge of a delivery moves to another charge month."""
    source = batch_source(read_feed(spark, sf_dir), batch)
    pairs = merge_pairs(read_current(spark, sf_dir), source, key=KEY, version=VERSION, carry=PARTITION_COLUMNS)
    moved = pairs.filter(F.col("_decision") == UPDATE).filter(
        ~(F.col("charge_year").eqNullSafe(F.col("_old_charge_year"))
          & F.col("charge_month").eqNullSafe(F.col("_old_charge_month")))
    )
    return moved.select(
        KEY,
        F.col("_old_charge_year").alias("old_year"),
        F.col("_old_charge_month").alias("old_month"),
        F.col("charge_year").alias("new_year"),
        F.col("charge_month").alias("new_month"),
    )


def merge_partition_footprint(spark: SparkSession, sf_dir: str, batch: int = 2) -> DataFrame:
    """Per charge-month partition, the rows a delivery's merge writes into it and
    moves out of it: the partitions an incremental load has to rewrite.

    inserted: new rows landing in the partition; updated: updated rows whose new
    partition it is; moved_out: updated rows that leave it for another one.
    """
    source = batch_source(read_feed(spark, sf_dir), batch)
    pairs = merge_pairs(read_current(spark, sf_dir), source, key=KEY, version=VERSION, carry=PARTITION_COLUMNS)
    changed = pairs.filter(F.col("_decision").isin("insert", UPDATE))
    moved = ~(F.col("charge_year").eqNullSafe(F.col("_old_charge_year"))
              & F.col("charge_month").eqNullSafe(F.col("_old_charge_month")))
    into = changed.select(*PARTITION_COLUMNS,
                          (F.col("_decision") == "insert").cast("long").alias("inserted"),
                          (F.col("_decision") == UPDATE).cast("long").alias("updated"),
                          F.lit(0).cast("long").alias("moved_out"))
    out_of = changed.filter((F.col("_decision") == UPDATE) & moved).select(
        F.col("_old_charge_year").alias("charge_year"), F.col("_old_charge_month").alias("charge_month"),
        F.lit(0).cast("long").alias("inserted"), F.lit(0).cast("long").alias("updated"),
        F.lit(1).cast("long").alias("moved_out"))
    return into.unionByName(out_of).groupBy(*PARTITION_COLUMNS).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("inserted", "updated", "moved_out")])


def emptied_partitions(spark: SparkSession, sf_dir: str, batch: int = 1) -> DataFrame:
    """Partitions that held rows before the merge of a delivery and none after.

    The merge is persisted, so these partitions are gone from the stored table.
    The counts before come from the input table, which the merge never changes.
    """
    table = seed_current(spark, sf_dir, "emptied_partitions")
    before = read_current(spark, sf_dir).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows_before"))
    apply_batch(table, read_feed(spark, sf_dir), batch, DEFAULT_RUN_TS)
    after = table.read().select(*PARTITION_COLUMNS).distinct()
    cond = F.lit(True)
    for p in PARTITION_COLUMNS:
        cond = cond & before[p].eqNullSafe(after[p])
    return before.join(after, cond, "left_anti")


def upsert_with_null_safe_keys(spark: SparkSession, sf_dir: str, batch: int = 2,
                               run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The silver merge with NULL case ids matching each other, so a replay of a
    delivery never inserts its NULL-id row again."""
    table = seed_current(spark, sf_dir, "upsert_with_null_safe_keys")
    apply_batch(table, read_feed(spark, sf_dir), batch, run_ts, null_safe=True)
    return table.read()


def load_cases_without_dedup(spark: SparkSession, sf_dir: str, batch: int = 2,
                             run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The silver merge with within-delivery de-duplication switched off.

    Fails, leaving the table unchanged, when a stored case occurs in several
    source rows; otherwise unmatched repeats are inserted as separate rows.
    """
    table = seed_current(spark, sf_dir, "load_cases_without_dedup")
    source = batch_source(read_feed(spark, sf_dir), batch, dedup=False)
    check_single_source_row(table.read(), source, key=KEY)
    merge_batch(table, source, run_ts, label=run_label(batch, run_ts))
    return table.read()


def initial_rows(feed: DataFrame, batch: int, run_ts: datetime) -> DataFrame:
    """The rows of a first load: newest row per case of the delivery, stamped."""
    return stamp_audit(batch_source(feed, batch), run_ts)


def initial_load_cases(spark: SparkSession, sf_dir: str, batch: int = 1,
                       run_ts: datetime = INITIAL_RUN_TS, namespace: str | None = None) -> DataFrame:
    """First silver run: create the current-state table from one delivery, and its
    entry ``case_current`` in ``namespace``, by default one of this run's own."""
    from casestar.sources.catalog import register_table

    folder = new_run_folder(spark, "initial_load_cases")
    table = current_table(spark, f"{folder}/silver/case_current")
    if not table.exists() or not table.partitions():
        table.create(initial_rows(in_even_parts(read_feed(spark, sf_dir)), batch, run_ts))
    register_table(spark, namespace or f"silver_{folder.rsplit('-', 1)[1]}", "case_current", table)
    return table.read()


def store_quarantined(feed: DataFrame, path: str) -> None:
    """Write the rows of ``feed`` that no load should take, with their reason."""
    bad = invalid_reason(feed).filter(F.col("reason").isNotNull()).select("batch_id", "file_name", "line_no", "reason", *RAW_COLUMNS)
    bad.write.partitionBy("batch_id").parquet(path)


def quarantine_invalid_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered rows with a missing key or unparseable dates or version, with the
    first reason that applies; stored in a quarantine table."""
    path = f"{new_run_folder(spark, 'quarantine_invalid_rows')}/quarantine/case_feed"
    store_quarantined(read_feed(spark, sf_dir), path)
    return spark.read.parquet(path).select("batch_id", "file_name", "line_no", "reason", *RAW_COLUMNS)


def load_validated_cases(spark: SparkSession, sf_dir: str, batch: int = 2, run_ts: datetime = DEFAULT_RUN_TS,
                         quarantine: bool = True) -> DataFrame:
    """The silver merge behind a quality gate: a delivery's invalid rows go to a
    quarantine table, and only the others are parsed, strictly, and merged.

    Without the quarantine, text that cannot be parsed stops the load before
    the table changes.
    """
    table = seed_current(spark, sf_dir, "load_validated_cases")
    feed = read_feed(spark, sf_dir).filter(F.col("batch_id") == F.lit(batch))
    if quarantine:
        store_quarantined(feed, f"{table.path.rsplit('/silver/', 1)[0]}/quarantine/case_feed")
        feed = loadable_rows(feed)
    require_parseable(feed)
    merge_batch(table, batch_source(feed, batch), run_ts, label=run_label(batch, run_ts))
    return table.read()


def loadable_rows(feed: DataFrame) -> DataFrame:
    """The rows that pass the quarantine rules, ready for cleansing."""
    return invalid_reason(feed).filter(F.col("reason").isNull()).drop("reason")


def region_month_case_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored cases per region, charge year and month, NULL a group; the silver
    job's review report."""
    return region_month_counts(read_current(spark, sf_dir))


def region_month_counts(current: DataFrame) -> DataFrame:
    counts = current.groupBy("region", "charge_year", "charge_month").agg(F.count(F.lit(1)).alias("case_count"))
    return counts.orderBy(F.col("region").asc_nulls_first(), F.col("charge_year").asc_nulls_first(),
                          F.col("charge_month").asc_nulls_first())

