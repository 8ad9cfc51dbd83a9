"""Deliveries read as a stream, one micro-batch per delivery file.

The source is a folder into which each delivery arrives as one Parquet file
with the ``case_feed`` columns; every file is its own micro-batch, taken in
arrival order. Deliveries too large for one file come as several: with
``files=None`` all files that have arrived are one micro-batch, and the stream
runs after each delivery. Progress is checkpointed, so a restarted stream
resumes with the next unprocessed file.

* :func:`upsert_stream` merges each micro-batch into the current-state table
  (the silver rule). A micro-batch that Spark runs again after a failure is
  recognised by the table's commit notes and takes effect once.
* :func:`region_month_count_stream` keeps case counts per region and charge
  month current by applying each merge's changes (+1 to the new group, -1 to
  the old group of an updated row).
* :func:`quality_count_stream` counts defects and repeated lines, and
  :func:`latest_row_stream` keeps each case's newest row. Each micro-batch adds
  to a stored table what its own delivery comes to, and nothing older is loaded
  or written again; readers combine the parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestar.model import CLEAN_COLUMNS, CLEAN_SCHEMA, KEY, PARTITION_COLUMNS, TIE_BREAK_COLUMNS, VERSION, batch_run_ts
from casestar.operators.cleanse import DEFECTS, cleanse_cases, defect_flags
from casestar.operators.latest import latest_per_key
from casestar.operators.merge import INSERT, UPDATE
from casestar.plans.replay import stage_sources
from casestar.plans.silver import merge_batch, region_month_counts, run_label
from casestar.sources.flat import FlatTable
from casestar.sources.store import PartitionedTable

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in [
        "case_id", "region", "offence_type", "age_group", "gender", "ethnicity",
        "charge_date", "resolution_date", "outcome", "source_modified_ts"]]
    + [
        T.StructField("batch_id", T.IntegerType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

LATEST_SCHEMA = T.StructType([T.StructField("batch_id", T.IntegerType(), True), *CLEAN_SCHEMA.fields])
LATEST_COLUMNS = LATEST_SCHEMA.fieldNames()

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("charge_year", T.IntegerType(), True),
        T.StructField("charge_month", T.IntegerType(), True),
        T.StructField("case_count", T.LongType(), True),
        T.StructField("as_of", T.StringType(), True),
    ]
)


def read_deliveries(spark: SparkSession, folder: str, files: int | None = 1) -> DataFrame:
    """The delivery folder as a stream, oldest first, ``files`` of them per
    micro-batch or, with None, all that have arrived."""
    stream = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    return (stream.option("maxFilesPerTrigger", files) if files else stream).parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class RegionMonthCounts:
    """Case counts per region and charge month, kept in step with a table.

    A marker file names the last run whose changes the counts include; when it
    lags the table's commit notes (a stop between the two writes), the counts
    are rebuilt from the table.
    """

    def __init__(self, spark: SparkSession, path: str, table: PartitionedTable):
        self.spark = spark
        self.store = FlatTable(spark, path, COUNT_SCHEMA)
        self.table = table
        self.marker = f"{path.rstrip('/')}-as-of.txt"

    def _mark(self, label: str) -> None:
        self.store.fs.write_text(self.marker, label)

    def rebuild(self, label: str) -> None:
        counts = region_month_counts(self.table.read()).withColumn("as_of", F.lit(label))
        self.store.replace(counts, files=1)
        self._mark(label)

    def as_of(self) -> str | None:
        if not self.store.fs.exists(self.marker):
            return None
        return self.store.fs.read_text(self.marker)

    def apply(self, deltas: DataFrame, label: str) -> None:
        keys = ["region", *PARTITION_COLUMNS]
        old = self.store.read().select(*keys, "case_count")
        merged = old.unionByName(deltas.select(*keys, F.col("delta").cast("long").alias("case_count")))
        summed = merged.groupBy(*keys).agg(F.sum("case_count").alias("case_count"))
        self.store.replace(summed.filter(F.col("case_count") > 0).withColumn("as_of", F.lit(label)), files=1)
        self._mark(label)

    def read(self) -> DataFrame:
        return self.store.read().drop("as_of")


def change_deltas(pairs: DataFrame) -> DataFrame:
    """Group count changes of one merge: +1 for every written row's group and
    -1 for an updated row's old group."""
    changed = pairs.filter(F.col("_decision").isin(INSERT, UPDATE))
    plus = changed.select("region", *PARTITION_COLUMNS, F.lit(1).alias("delta"))
    minus = changed.filter(F.col("_decision") == UPDATE).select(
        F.col("_old_region").alias("region"),
        *[F.col(f"_old_{p}").alias(p) for p in PARTITION_COLUMNS],
        F.lit(-1).alias("delta"),
    )
    return plus.unionByName(minus).groupBy("region", *PARTITION_COLUMNS).agg(F.sum("delta").alias("delta"))


def upsert_stream(spark: SparkSession, deliveries: str, table: PartitionedTable, checkpoint: str,
                  run_ts_of: Callable[[int], datetime] = batch_run_ts,
                  counts: RegionMonthCounts | None = None, files: int | None = 1) -> None:
    """Merge every delivery of the stream into ``table`` in arrival order."""

    def process(batch: DataFrame, _epoch: int) -> None:
        table.finish_pending()
        history = table.commits()
        done = set(history)
        if counts is not None and history and counts.as_of() != history[-1]:
            counts.rebuild(history[-1])
        # Stored once, since each step of a merge reads its source again.
        delivered = f"{table.path.rsplit('/', 1)[0]}/_delivered-{uuid.uuid4().hex[:12]}"
        try:
            sources = stage_sources(batch, delivered)
            for b in sorted(int(d.split("=")[1]) for d in table.fs.list_dirs(delivered) if d.startswith("batch_id=")):
                if run_label(b, run_ts_of(b)) not in done:
                    merge(b, sources.filter(F.col("batch_id") == F.lit(b)).select(*CLEAN_COLUMNS))
        finally:
            table.fs.delete(delivered)

    def merge(b: int, source: DataFrame) -> None:
        label = run_label(b, run_ts_of(b))
        captured: dict[str, list] = {}

        def keep_deltas(pairs: DataFrame) -> None:
            captured["rows"] = change_deltas(pairs).collect()

        merge_batch(table, source, run_ts_of(b), label=label, carry=["region"], apart=True, source_stored=True,
                    on_pairs=keep_deltas if counts is not None else None)
        if counts is not None:
            deltas = spark.createDataFrame(captured["rows"], "region string, charge_year int, charge_month int, delta long")
            counts.apply(deltas, label)

    if counts is not None and not counts.store.exists():
        counts.rebuild("")
    _run(read_deliveries(spark, deliveries, files).writeStream.foreachBatch(process), checkpoint)


def quality_count_stream(spark: SparkSession, deliveries: str, out: str, checkpoint: str, files: int | None = 1) -> DataFrame:
    """Per-folder quality counts over the whole stream.

    Each micro-batch stores, in folders of its own, the counts of its delivery and
    which lines it had. A repeated micro-batch writes them anew.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        sums = [F.sum(F.col(f"_{d}").cast("long")).alias(d) for d in DEFECTS]
        defects = defect_flags(batch).groupBy("folder").agg(F.count(F.lit(1)).alias("rows"), *sums)
        defects.coalesce(1).write.mode("overwrite").parquet(f"{out}/defects/epoch={epoch}")
        line_bitmaps(batch).write.mode("overwrite").parquet(f"{out}/lines/epoch={epoch}")

    _run(read_deliveries(spark, deliveries, files).writeStream.foreachBatch(write), checkpoint)
    return stored_quality_counts(spark, out)


def line_bitmaps(feed: DataFrame) -> DataFrame:
    """Which lines of each file are in ``feed``, as one bitmap for every 32,768
    line numbers. A line without a number is one more line of its file."""
    return feed.groupBy("folder", "file_name", F.bitmap_bucket_number("line_no").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines"))


def stored_quality_counts(spark: SparkSession, out: str) -> DataFrame:
    """The quality counts of all deliveries that the stream has taken so far."""
    counts = "folder string, " + ", ".join(f"{c} long" for c in ("rows", *DEFECTS))
    found = spark.read.schema(counts).parquet(f"{out}/defects").groupBy("folder").agg(*[F.sum(c).alias(c) for c in ("rows", *DEFECTS)])
    parts = spark.read.schema("folder string, file_name string, part long, lines binary").parquet(f"{out}/lines")
    # A line that several deliveries had is one bit.
    merged = parts.groupBy("folder", "file_name", "part").agg(F.bitmap_or_agg("lines").alias("lines"))
    lines = F.when(F.col("part").isNull(), F.lit(1)).otherwise(F.bitmap_count("lines"))
    different = merged.groupBy(F.col("folder").alias("_folder")).agg(F.sum(lines).alias("lines"))
    return found.join(different, F.col("folder").eqNullSafe(F.col("_folder"))).select(
        "folder", "rows", *DEFECTS, (F.col("rows") - F.col("lines")).cast("long").alias("repeated_lines"))


def newest_of_all(rows: DataFrame) -> DataFrame:
    """Each case's newest row over deliveries: of equal versions that of the later
    delivery, then as within a delivery."""
    ranked = latest_per_key(rows.withColumn("_earlier", -F.col("batch_id")), [KEY], VERSION, ["_earlier", *TIE_BREAK_COLUMNS])
    return ranked.select(*LATEST_COLUMNS)


def latest_row_stream(spark: SparkSession, deliveries: str, out: str, checkpoint: str, files: int | None = 1) -> DataFrame:
    """The newest cleansed row of every case over the whole stream.

    Each micro-batch adds the newest row of the cases that it holds, to a folder of
    its own, which a repeated micro-batch writes anew; :func:`latest_rows` reads the
    table, where an older row arriving later never wins.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        newest_of_all(cleanse_cases(batch, keep=["batch_id"])).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    _run(read_deliveries(spark, deliveries, files).writeStream.foreachBatch(write), checkpoint)
    return latest_rows(spark, out)


def latest_rows(spark: SparkSession, out: str) -> DataFrame:
    """Each case's newest row in all deliveries that the stream has taken so far."""
    return newest_of_all(spark.read.schema(LATEST_SCHEMA).parquet(out))
