"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from casestar.model import CURRENT_COLUMNS, FACT_COLUMNS
from casestar.operators.sizing import UNKNOWN_BYTES, planned_bytes

PART_BYTES = 8 * 1024 * 1024  # of compressed files whose rows one task sorts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a single large row group, say) over all cores; inputs that are
    already split finer are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_even_parts(feed: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``feed`` in as many parts as its size asks for, for jobs that sort all rows.

    Rows take many times the room of their files, so a task that sorts a whole file
    split needs more memory the larger the feed. Rows are dealt by their line, which
    takes no sort of its own.
    """
    size = planned_bytes(feed)
    parts = math.ceil(size / part_bytes)
    if size == UNKNOWN_BYTES or parts <= feed.sparkSession.sparkContext.defaultParallelism:
        return feed
    return feed.repartition(parts, "file_name", "line_no")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rows; the widest and largest input, so spread over all cores."""
    return spread_over_cores(read_table(spark, folder, "case_feed"))


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_current").select(*CURRENT_COLUMNS)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_fact_prior").select(*FACT_COLUMNS)
