"""Reports over the star schema and checks of its integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.functions import fold_variant, month_key
from casestar.model import DEMOGRAPHIC, DIMENSIONS, OFFENCE, OUTCOME, REGION
from casestar.operators.calendar import build_calendar
from casestar.operators.sizing import broadcast_if_small
from casestar.operators.star import share_within, star_counts
from casestar.sources.tables import read_current, read_fact, read_table


def _members(spark: SparkSession, sf_dir: str, dim) -> DataFrame:
    return read_table(spark, sf_dir, dim.table).select(*dim.schema.fieldNames())


def star_case_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts by region, offence and charge year through the star schema."""
    fact = read_fact(spark, sf_dir)
    lookups = [(_members(spark, sf_dir, REGION), REGION.key, REGION.values),
               (_members(spark, sf_dir, OFFENCE), OFFENCE.key, OFFENCE.values)]
    return star_counts(fact, lookups, ["region", "offence_type", "charge_year"])


def outcome_share_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts per region and outcome and each outcome's share of its region."""
    fact = read_fact(spark, sf_dir)
    lookups = [(_members(spark, sf_dir, REGION), REGION.key, REGION.values),
               (_members(spark, sf_dir, OUTCOME), OUTCOME.key, OUTCOME.values)]
    counts = star_counts(fact, lookups, ["region", "outcome"])
    return share_within(counts, ["region"], "case_count")


YOUNG_CONVICTIONS = {"age_group": ["Under 18", "18-24"], "outcome": ["Convicted", "Guilty Plea"]}


def filtered_star_report(spark: SparkSession, sf_dir: str, by: tuple[str, ...] = ("region", "year", "quarter"),
                         where: dict[str, list[str]] = YOUNG_CONVICTIONS) -> DataFrame:
    """Facts by chosen attributes, of those whose attributes have chosen values.

    Attributes are those of the four dimensions and, for the charge date, of
    the calendar built from the current-state table.
    """
    calendar = build_calendar(read_current(spark, sf_dir)).withColumnRenamed("date_key", "charge_date_key")
    lookups = [(_members(spark, sf_dir, d), d.key, d.values) for d in DIMENSIONS]
    return star_counts(read_fact(spark, sf_dir), [*lookups, (calendar, "charge_date_key", ["year", "quarter"])], by, where=where)


def resolution_progress_by_charge_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per charge month: how many cases, and what share, were resolved within so
    many months of it.

    Cases are counted per month and delay first; the running sums then go over
    a few rows for each charge month.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    delay = F.greatest(month("resolution_date") - month("charge_date"), F.lit(0))
    current = read_current(spark, sf_dir).filter(F.col("charge_date").isNotNull())
    counts = current.groupBy(F.year("charge_date").alias("charge_year"), F.month("charge_date").alias("charge_month"),
                             F.when(F.col("resolution_date").isNotNull(), delay).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    # Every month has a row for delay 0; open cases count towards it with 0 resolved.
    steps = counts.groupBy("charge_year", "charge_month", F.coalesce("k", F.lit(0)).alias("k")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("k").isNotNull(), F.col("n")).otherwise(0)).alias("resolved"))
    zero = counts.select("charge_year", "charge_month").distinct().select("*", F.lit(0).alias("k"), F.lit(0).alias("n"), F.lit(0).alias("resolved"))
    steps = steps.union(zero).groupBy("charge_year", "charge_month", "k").agg(F.sum("n").alias("n"), F.sum("resolved").alias("resolved"))
    of_month = Window.partitionBy("charge_year", "charge_month")
    charged = F.sum("n").over(of_month)
    resolved = F.sum("resolved").over(of_month.orderBy("k"))
    return steps.select("charge_year", "charge_month", F.col("k").alias("months_since_charge"), charged.alias("charged_cases"),
                        resolved.alias("resolved_cases"), (resolved / charged).alias("resolved_share"))


def demographic_case_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts per demographic combination through the star schema."""
    fact = read_fact(spark, sf_dir)
    lookups = [(_members(spark, sf_dir, DEMOGRAPHIC), DEMOGRAPHIC.key, DEMOGRAPHIC.values)]
    return star_counts(fact, lookups, DEMOGRAPHIC.values)


def monthly_charged_and_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per yyyymm: facts charged and facts resolved, from the two date roles."""
    fact = read_fact(spark, sf_dir)
    roles = F.array(
        F.struct((F.col("charge_date_key") / 100).cast("int").alias("month_key"),
                 F.lit(1).alias("c"), F.lit(0).alias("r")),
        F.struct((F.col("resolution_date_key") / 100).cast("int").alias("month_key"),
                 F.lit(0).alias("c"), F.lit(1).alias("r")),
    )
    events = fact.select(F.explode(roles).alias("e")).select("e.*").filter(F.col("month_key").isNotNull())
    return events.groupBy("month_key").agg(F.sum("c").cast("long").alias("charged"),
                                           F.sum("r").cast("long").alias("resolved"))


def open_backlog_by_month_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases open at each month end: charged by then and not yet resolved.

    A case charged in month c and resolved in month r is open at the ends of
    months c .. r-1 (never when r <= c), so it adds +1 at c and -1 at r; the per-month
    deltas are aggregated first and a running sum over the (small) month spine
    gives the backlog.
    """
    current = read_current(spark, sf_dir).filter(F.col("charge_date").isNotNull())
    start = F.trunc("charge_date", "month")
    stop = F.trunc("resolution_date", "month")
    deltas = current.select(
        F.explode(F.array(
            F.struct(F.when(F.col("resolution_date").isNull() | (stop > start), start).alias("m"),
                     F.lit(1).alias("d")),
            F.struct(F.when(stop > start, stop).alias("m"), F.lit(-1).alias("d")),
        )).alias("e")
    ).select("e.*").filter(F.col("m").isNotNull()).groupBy("m").agg(F.sum("d").alias("d"))
    bounds = read_current(spark, sf_dir).agg(
        F.min("charge_date").alias("lo"),
        F.greatest(F.max("charge_date"), F.max("resolution_date")).alias("hi"),
    ).filter(F.col("lo").isNotNull())
    months = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("m"))
    spine = months.join(deltas, "m", "left")
    running = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    return spine.select(month_key(F.col("m")).alias("month_key"), F.last_day("m").alias("month_end"),
                        running.cast("long").alias("open_cases"))


def _resolved_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    current = read_current(spark, sf_dir)
    done = current.filter(F.col("charge_date").isNotNull() & F.col("resolution_date").isNotNull())
    return done.select("offence_type", F.datediff("resolution_date", "charge_date").alias("days"))


def resolution_days_by_offence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per offence: resolved cases and mean, min and max days from charge to resolution."""
    return _resolved_days(spark, sf_dir).groupBy("offence_type").agg(
        F.count(F.lit(1)).alias("resolved_cases"),
        F.avg("days").cast("double").alias("mean_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def approx_resolution_days_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per offence: exact resolved count with approximate median and 90th
    percentile of days to resolution (rank error about 1/accuracy)."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    agg = _resolved_days(spark, sf_dir).groupBy("offence_type").agg(
        F.count(F.lit(1)).alias("resolved_cases"), q.alias("_q"))
    return agg.select("offence_type", "resolved_cases", F.col("_q")[0].cast("double").alias("median_days"),
                      F.col("_q")[1].cast("double").alias("p90_days"))


def dangling_fact_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact keys pointing at no dimension member or at no day of the calendar
    built from the current-state table; one row per fact row and key."""
    fact = read_fact(spark, sf_dir)
    names = [d.key for d in DIMENSIONS] + ["charge_date_key", "resolution_date_key"]
    keys = fact.select("case_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("key_name"), F.col(n).cast("long").alias("key_value")) for n in names
    ])).alias("k")).select("case_id", "k.*").filter(F.col("key_value").isNotNull())
    valid = None
    for d in DIMENSIONS:
        part = read_table(spark, sf_dir, d.table).select(F.lit(d.key).alias("key_name"),
                                                         F.col(d.key).cast("long").alias("key_value"))
        valid = part if valid is None else valid.unionByName(part)
    calendar = build_calendar(read_current(spark, sf_dir)).select(F.col("date_key").cast("long").alias("key_value"))
    for n in ("charge_date_key", "resolution_date_key"):
        valid = valid.unionByName(calendar.select(F.lit(n).alias("key_name"), "key_value"))
    valid = broadcast_if_small(valid.distinct())
    return keys.join(valid, ["key_name", "key_value"], "left_anti").select("case_id", "key_name", "key_value")


def fact_current_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases missing from one of the two tables, or held at different versions."""
    cur = read_current(spark, sf_dir).filter(F.col("case_id").isNotNull()) \
        .select("case_id", F.col("source_modified_ts").alias("current_version"), F.lit(True).alias("_c"))
    fact = read_fact(spark, sf_dir).filter(F.col("case_id").isNotNull()) \
        .select(F.col("case_id").alias("_fid"), F.col("source_modified_ts").alias("fact_version"), F.lit(True).alias("_f"))
    j = cur.join(fact, cur["case_id"] == fact["_fid"], "full_outer")
    status = (
        F.when(F.col("_f").isNull(), F.lit("missing_in_fact"))
        .when(F.col("_c").isNull(), F.lit("missing_in_current"))
        .when(F.col("current_version").eqNullSafe(F.col("fact_version")), F.lit(None))
        .when(F.col("fact_version").isNull() | (F.col("current_version").isNotNull()
                                                & (F.col("fact_version") < F.col("current_version"))),
              F.lit("fact_older"))
        .otherwise(F.lit("fact_newer"))
    )
    out = j.select(F.coalesce("case_id", "_fid").alias("case_id"), status.alias("status"),
                   "current_version", "fact_version")
    return out.filter(F.col("status").isNotNull())


def dimension_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per dimension: members, key range, missing and repeated keys, repeated values.

    ``missing_keys`` counts the integers 1..max_key with no row: max_key minus
    the distinct keys of at least 1 (none exceeds the maximum).
    """
    out = None
    for d in DIMENSIONS:
        df = read_table(spark, sf_dir, d.table)
        key = F.col(d.key).cast("long")
        stats = df.agg(
            F.count(F.lit(1)).alias("members"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            F.count_distinct(key).alias("_keys"),
            F.count_distinct(F.when(key >= 1, key)).alias("_keys_in_range"),
            F.count_distinct(F.struct(*d.values)).alias("_values"),
        )
        part = stats.select(
            F.lit(d.name).alias("dimension"),
            F.col("members").cast("long"),
            "min_key",
            "max_key",
            F.greatest(F.coalesce(F.col("max_key"), F.lit(0)) - F.col("_keys_in_range"), F.lit(0))
            .cast("long").alias("missing_keys"),
            (F.col("members") - F.col("_keys")).cast("long").alias("duplicate_keys"),
            (F.col("members") - F.col("_values")).cast("long").alias("duplicate_members"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def case_variant_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members of one dimension that differ only in letter case or outer white
    space, and so split one category over several keys."""
    out = None
    for d in (OFFENCE, OUTCOME, REGION):
        value = d.values[0]
        df = read_table(spark, sf_dir, d.table).select(
            F.lit(d.name).alias("dimension"),
            F.col(d.key).cast("long").alias("member_key"),
            F.col(value).alias("member"),
            fold_variant(F.col(value)).alias("folded"),
        )
        out = df if out is None else out.unionByName(df)
    shared = Window.partitionBy("dimension", "folded")
    return out.withColumn("_n", F.count(F.lit(1)).over(shared)).filter(F.col("_n") >= 2).drop("_n")
