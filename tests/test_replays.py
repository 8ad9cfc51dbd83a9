"""Deliveries applied in order: the persisted replays against brute-force
replays in DuckDB, resumption after a stop, and the statistics' laws."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, spark_rows
from conftest import data_dir
from casestar.model import CLEAN_COLUMNS, batch_run_ts
from casestar.plans import gold, gold_sql, silver_sql
from casestar.plans.silver import batch_source, current_table, merge_batch, seed_current
from casestar.sources.tables import read_feed

SF = data_dir("sf0.001")
LAST = 4


def replayed_sql(last: int) -> str:
    return f"WITH {silver_sql.replayed_cte(last)} SELECT * FROM replayed"


def _members_sql(con) -> None:
    for name, sql in [("offence_members", gold_sql.EXTENDED_OFFENCE_MEMBERS),
                      ("outcome_members", gold_sql.EXTENDED_OUTCOME_MEMBERS),
                      ("region_members", gold_sql.EXTENDED_REGION_MEMBERS),
                      ("demographic_members", gold_sql.EXTENDED_DEMOGRAPHIC_MEMBERS)]:
        con.execute(f"CREATE OR REPLACE TABLE next_{name} AS {sql}")
    for name in ("offence_members", "outcome_members", "region_members", "demographic_members"):
        con.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM next_{name}")


def brute_force_gold(folder: str, last: int, with_facts: bool):
    """Replay silver and gold delivery by delivery in DuckDB tables."""
    src = duck(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("case_feed", "offence_members", "outcome_members", "region_members", "demographic_members",
              "case_fact_prior"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for b in range(1, last + 1):
        state = src.execute(replayed_sql(b)).df()
        con.register("state", state)
        con.execute("CREATE OR REPLACE TABLE case_current AS SELECT * FROM state")
        _members_sql(con)
        if with_facts:
            run = silver_sql.ts_sql(batch_run_ts(b).strftime("%Y-%m-%d %H:%M:%S"))
            con.execute(f"CREATE OR REPLACE TABLE next_fact AS {gold_sql.gold_fact_after_merge(run)}")
            con.execute("CREATE OR REPLACE TABLE case_fact_prior AS SELECT * FROM next_fact")
    return con


def test_small_merges_in_a_row_leave_the_partitions_alone(spark, scratch):
    """Rows made up here: 40,000 stored cases in many months, one twice with
    different versions and one without an id; then deliveries of a few cases."""
    day = "date_add(date'2020-01-01', cast(id % 900 as int))"
    stored = spark.range(40_000).selectExpr(
        "concat('C', id) as case_id", "'North' as region", "'Fraud' as offence_type", "'18-24' as age_group", "'Male' as gender",
        "concat('first', id) as ethnicity", f"{day} as charge_date", "cast(null as date) as resolution_date", "'Open' as outcome",
        "timestamp'2024-01-01 00:00:00' as source_modified_ts", f"year({day}) as charge_year", f"month({day}) as charge_month",
        "timestamp'2024-02-01 00:00:00' as created_ts", "timestamp'2024-02-01 00:00:00' as modified_ts")
    again = stored.where("case_id = 'C7'").withColumn("source_modified_ts", F.expr("timestamp'2024-06-01 00:00:00'"))
    stored = stored.unionByName(again).unionByName(stored.where("case_id = 'C8'").withColumn("case_id", F.lit(None).cast("string")))
    tables = [current_table(spark, f"{scratch}/{name}") for name in ("apart", "rewritten")]
    for t in tables:
        t.create(stored)
    files = lambda t: {r[0] for r in spark.read.parquet(t.path).select("_metadata.file_path").distinct().collect()}
    before = files(tables[0])
    for b, month in enumerate((3, 7, 9, 5), 1):
        source = stored.where(f"case_id is null or case_id in ('C7', 'C9', 'C{100 * b}')").dropDuplicates(["case_id"]).withColumns({
            "source_modified_ts": F.expr(f"timestamp'2024-0{month}-01 00:00:00'"), "ethnicity": F.lit("later"),
            "charge_year": F.lit(2030 + b), "outcome": F.lit(f"after {b}")})
        new = source.where("case_id = 'C9'").withColumn("case_id", F.lit(f"new {b // 3}"))
        source = source.unionByName(new).select(*CLEAN_COLUMNS)
        outcomes = [merge_batch(t, source, batch_run_ts(b), apart=t is tables[0]) for t in tables]
        assert outcomes[0].decisions == outcomes[1].decisions
        written = [spark_rows(o.written_rows(t)) for o, t in zip(outcomes, tables)]
        assert written[0] == written[1]
        assert spark_rows(tables[0].read()) == spark_rows(tables[1].read())
    assert files(tables[0]) == before, "small merges write their own rows only"
    tables[0].fold_changes()
    assert not tables[0].change_sets() and files(tables[0]) != before
    assert spark_rows(current_table(spark, tables[0].path).read()) == spark_rows(tables[1].read())


def test_a_merge_leaves_only_its_changes_on_disk(spark):
    """What it found out about each row is packed by column and gone afterwards."""
    kept = lambda: sorted(f for _, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
                          for f in files if f.startswith("part-") and "." not in f)
    table = seed_current(spark, SF, "left-on-disk")
    source, before, seen = batch_source(read_feed(spark, SF), 2), kept(), []
    for apart in (True, False):
        merge_batch(table, source, batch_run_ts(2 + apart), apart=apart, on_pairs=lambda pairs: seen.extend(pairs.inputFiles()))
    assert kept() == before
    assert seen and all(f.endswith(".parquet") for f in seen)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in seen)


def test_calendar_from_changes_covers_all_cases(spark, scratch):
    """Dates made up here; the earliest and the latest are not among the changes."""
    dates = "charge_date date, resolution_date date"
    d = lambda month, day: date(2024, month, day)
    rows = spark.createDataFrame([(d(1, 5), None), (d(2, 1), d(3, 1)), (d(2, 2), d(5, 9)), (None, d(4, 1))], dates)
    tables = gold.GoldTables(spark, scratch)
    gold.refresh_calendar(tables, rows, rows.where("charge_date = '2024-02-01'"))
    bounds = tables.calendar.read().selectExpr("min(date)", "max(date)", "count(*)").first()
    assert tuple(bounds) == (d(1, 5), d(5, 9), 126)
