"""Streaming jobs over small deliveries written as files by the test; their
final results must equal the batch jobs on the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from edge_rows import BATCH_1, BATCH_2, feed
from casestar.model import CLEAN_COLUMNS, INITIAL_RUN_TS, KEY
from casestar.plans.feed_reports import quality_counts
from casestar.plans.silver import current_table, initial_rows
from casestar.streaming import feed_stream
from casestar.streaming.feed_stream import (
    FEED_SCHEMA,
    latest_row_stream,
    quality_count_stream,
    upsert_stream,
)

# A third made-up delivery: a late older row for A2, a newer row for A6 and a
# repeated line.
BATCH_3 = [
    ("A2", "north west", "Fraud", "25-34", "female", "mixed", "02/02/2024", "", "Open", "01/04/2024 08:00"),
    ("A6", "south east", "Arson", "18-24", "male", "white", "08/01/2024", "01/04/2024", "Convicted", "02/04/2024 09:00"),
    ("A6", "south east", "Arson", "18-24", "male", "white", "08/01/2024", "01/04/2024", "Convicted", "02/04/2024 09:00"),
]


def deliveries(spark, folder):
    rows = feed(spark, [(1, BATCH_1), (2, BATCH_2), (3, BATCH_3)]).select(*FEED_SCHEMA.fieldNames())
    # The two identical A6 rows of delivery 3 are one line delivered twice.
    rows = rows.withColumn("line_no", F.when((F.col("batch_id") == 3) & (F.col("line_no") == 4), F.lit(3))
                           .otherwise(F.col("line_no")))
    os.makedirs(folder)
    for b in (1, 2, 3):
        tmp = f"{folder}/_tmp{b}"
        rows.filter(F.col("batch_id") == b).coalesce(1).write.parquet(tmp)
        part = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{folder}/delivery-{b:03d}.parquet")
    return rows


def start_table(spark, path, rows):
    """An empty current-state table for the deliveries to fill."""
    table = current_table(spark, path)
    table.create(initial_rows(rows, 1, INITIAL_RUN_TS).limit(0))
    return table


def test_upsert_stream_merges_from_stored_rows(spark, scratch, monkeypatch):
    """The steps of a merge read a micro-batch's newest rows from files, not from memory."""
    rows, read = deliveries(spark, f"{scratch}/in"), []
    merge = feed_stream.merge_batch

    def watched(table, source, *args, **kwargs):
        read.append(source.inputFiles())
        return merge(table, source, *args, **kwargs)

    monkeypatch.setattr(feed_stream, "merge_batch", watched)
    upsert_stream(spark, f"{scratch}/in", start_table(spark, f"{scratch}/tables/streamed", rows), f"{scratch}/ckpt", files=None)
    assert len(read) == 3 and all(read)
    assert os.listdir(f"{scratch}/tables") == ["streamed"], "they go once the merges are done"


def test_latest_row_stream(spark, scratch):
    rows = deliveries(spark, f"{scratch}/in")
    got = latest_row_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    from pyspark.sql import Window

    from casestar.model import TIE_BREAK_COLUMNS, VERSION
    from casestar.operators.cleanse import cleanse_cases

    clean = cleanse_cases(rows, keep=["batch_id"])
    order = [F.col(VERSION).desc_nulls_last(), F.col("batch_id").desc()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]
    want = clean.withColumn("_r", F.row_number().over(Window.partitionBy(KEY).orderBy(*order))) \
        .filter("_r = 1").select("batch_id", *CLEAN_COLUMNS)
    assert spark_rows(got) == spark_rows(want)
    a6 = [r for r in got.collect() if r["case_id"] == "A6"][0]
    assert a6["batch_id"] == 3
    written = spark.read.parquet(f"{scratch}/out").groupBy("epoch").agg(F.collect_set("case_id").alias("cases")).collect()
    held = {b - 1: {r[0].strip() for r in rows.filter(F.col("batch_id") == b).select("case_id").collect() if r[0] is not None} for b in (1, 2, 3)}
    assert {r.epoch: set(r.cases) for r in written} == held, "a micro-batch writes the cases of its delivery and no others"
    assert spark_rows(latest_row_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")) == spark_rows(want)


def test_quality_count_stream(spark, scratch):
    rows = deliveries(spark, f"{scratch}/in")
    got = quality_count_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    want = quality_counts(rows, ["folder"])
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    assert got.first()["repeated_lines"] == 1


def test_lines_that_come_again_in_a_later_delivery_count_as_repeated(spark, scratch):
    rows = deliveries(spark, f"{scratch}/in")
    again = rows.filter("batch_id = 1").withColumn("batch_id", F.lit(4))
    again.repartition(2).write.mode("append").parquet(f"{scratch}/in")
    got = quality_count_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    want = quality_counts(rows.unionByName(again), ["folder"])
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    assert got.agg({"repeated_lines": "sum"}).first()[0] == 1 + again.count()


def test_streams_remember_no_lines_or_cases_between_micro_batches(spark, scratch):
    """A delivery of several files is one micro-batch; the checkpoint holds progress alone."""
    rows = deliveries(spark, f"{scratch}/in")
    quality_count_stream(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/a", files=None)
    latest = latest_row_stream(spark, f"{scratch}/in", f"{scratch}/rows", f"{scratch}/b", files=None)
    assert latest.count() == rows.select(F.trim(KEY)).distinct().count()
    for place in ("a", "b"):
        assert os.listdir(f"{scratch}/{place}/commits").count("0") == 1 and "1" not in os.listdir(f"{scratch}/{place}/commits")
        assert not os.path.exists(f"{scratch}/{place}/state")
