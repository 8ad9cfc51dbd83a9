"""Reports over the raw deliveries: quality, spelling, arrival and revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.functions import fold_spelling, trim_spaces
from casestar.operators.cleanse import DEFECTS, defect_flags, invalid_reason
from casestar.plans.silver import cleansed_feed
from casestar.sources.tables import read_feed


def quality_counts(feed: DataFrame, by: list[str]) -> DataFrame:
    """Rows and defect counts per group, plus repeated lines (rows minus
    distinct file and line)."""
    flagged = defect_flags(feed)
    sums = [F.sum(F.col(f"_{d}").cast("long")).alias(d) for d in DEFECTS]
    counts = flagged.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)
    lines = feed.select(*by, "file_name", "line_no").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_lines"))
    out = counts.join(lines, by, "left").withColumn("repeated_lines", (F.col("rows") - F.col("_lines")).cast("long"))
    cols = ["rows", *DEFECTS, "repeated_lines"]
    return out.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def feed_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery and folder: rows and the defects the loads otherwise tolerate."""
    return quality_counts(read_feed(spark, sf_dir), ["batch_id", "folder"])


def quarantine_rates_by_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per folder and delivery: the share of rows that the loads quarantine,
    beside that of the folder's delivery before, to find sources that degrade."""
    counts = invalid_reason(read_feed(spark, sf_dir)).groupBy("folder", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("reason").alias("quarantined"))
    share = counts.withColumn("quarantined_share", F.col("quarantined") / F.col("rows"))
    before = F.lag("quarantined_share").over(Window.partitionBy("folder").orderBy("batch_id"))
    return share.withColumn("previous_share", before)


def region_folder_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose region text names another region than their delivery folder."""
    feed = read_feed(spark, sf_dir)
    folded = feed.select("folder", fold_spelling(F.col("region")).alias("region_folded"),
                         fold_spelling(F.col("folder")).alias("_folder_folded"))
    bad = folded.filter(F.col("region_folded").isNotNull() & (F.col("region_folded") != "")
                        & (F.col("region_folded") != F.col("_folder_folded")))
    return bad.groupBy("folder", "region_folded").agg(F.count(F.lit(1)).alias("rows"))


def region_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleansed region spellings that fold to the same name (case, spaces and
    underscores ignored), each a separate dimension member."""
    clean = cleansed_feed(read_feed(spark, sf_dir)).select("region")
    clean = clean.filter(F.col("region").isNotNull() & (F.col("region") != ""))
    counts = clean.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("folded", fold_spelling(F.col("region")))
    spellings = Window.partitionBy("folded")
    many = counts.withColumn("_n", F.count(F.lit(1)).over(spellings)).filter(F.col("_n") >= 2)
    return many.select("folded", "region", F.col("rows").cast("long"))


def case_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per case: rows delivered, distinct versions and batches, first and last
    batch and version."""
    clean = cleansed_feed(read_feed(spark, sf_dir)).filter(F.col("case_id").isNotNull())
    return clean.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_modified_ts").alias("versions"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("source_modified_ts").alias("first_version"),
        F.max("source_modified_ts").alias("last_version"),
    )


def late_arriving_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows older than a version of the same case delivered in an earlier batch.

    The newest version per case and batch is aggregated first (a case holds
    at most one row per batch there), so the running maximum over earlier
    batches is a small window per case.
    """
    clean = cleansed_feed(read_feed(spark, sf_dir)).filter(
        F.col("case_id").isNotNull() & F.col("source_modified_ts").isNotNull()
    )
    per_batch = clean.groupBy("case_id", "batch_id").agg(F.max("source_modified_ts").alias("_batch_max"))
    earlier = Window.partitionBy("case_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.withColumn("prior_max_version", F.max("_batch_max").over(earlier)) \
        .filter(F.col("prior_max_version").isNotNull()).drop("_batch_max")
    rows = clean.join(prior, ["case_id", "batch_id"], "inner")
    late = rows.filter(F.col("source_modified_ts") < F.col("prior_max_version"))
    return late.select("batch_id", "file_name", "line_no", "case_id",
                       F.col("source_modified_ts").alias("version"), "prior_max_version")


def new_cases_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases first delivered per batch and folder (first folder: smallest name
    among the case's rows in its first batch)."""
    feed = read_feed(spark, sf_dir)
    rows = feed.select(trim_spaces(F.col("case_id")).alias("case_id"), "batch_id", "folder") \
        .filter(F.col("case_id").isNotNull())
    first = rows.groupBy("case_id").agg(F.min(F.struct("batch_id", "folder")).alias("_first"))
    return first.groupBy(F.col("_first.batch_id").alias("batch_id"), F.col("_first.folder").alias("folder")) \
        .agg(F.count(F.lit(1)).alias("new_cases"))


def approx_distinct_cases_by_folder(spark: SparkSession, sf_dir: str, log_buckets: int = 14) -> DataFrame:
    """Distinct cases per delivery and folder, estimated with one HyperLogLog
    sketch per group.

    With 2**14 buckets small groups come out exact and large ones within about
    one percent. The sketch gets hashes because it would ignore an empty id;
    NULL ids are no case.
    """
    case = trim_spaces(F.col("case_id"))
    hashed = F.when(case.isNotNull(), F.xxhash64(case))
    return read_feed(spark, sf_dir).groupBy("batch_id", "folder").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_buckets)), F.lit(0)).cast("double").alias("approx_cases"))
