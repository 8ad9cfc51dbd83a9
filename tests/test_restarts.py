"""Runs that stop at a bad moment: the next one ends like a clean run."""

from __future__ import annotations

import pytest
from conftest import data_dir
from casestar.model import DEFAULT_RUN_TS, OFFENCE
from casestar.operators.merge import MergeConflictError
from casestar.operators.sizing import fits_broadcast
from casestar.plans import feed_reports, gold, silver
from casestar.plans.gold import GoldTables, run_gold
from casestar.sources.catalog import register_table
from casestar.sources.files import FileSystem
from casestar.sources.tables import read_current, read_feed, read_table


class Stopped(Exception):
    pass


def stop_at_rename(monkeypatch, number: int) -> None:
    """Let the file system fail at its ``number``-th rename from now on."""
    rename, count = FileSystem.rename, [0]

    def failing(self, src, dst):
        count[0] += 1
        if count[0] == number:
            raise Stopped
        return rename(self, src, dst)
    monkeypatch.setattr(FileSystem, "rename", failing)


def test_stopped_first_write_leaves_no_table(spark, scratch, monkeypatch):
    rows, table = read_current(spark, data_dir("sf0.001")), silver.current_table(spark, f"{scratch}/t")
    with monkeypatch.context() as m:
        stop_at_rename(m, 1)
        with pytest.raises(Stopped):
            table.create(rows)
    assert not table.exists()
    table.create(rows)
    assert table.read().count() == rows.count()
    with pytest.raises(FileExistsError):
        table.create(rows)


@pytest.mark.parametrize("number", [1, 2])
def test_stopped_replacement_keeps_a_dimension(spark, scratch, monkeypatch, number):
    members = read_table(spark, data_dir("sf0.001"), OFFENCE.table)
    table = GoldTables(spark, scratch).dims[OFFENCE.name]
    table.replace(members)
    with monkeypatch.context() as m:
        stop_at_rename(m, number)
        with pytest.raises(Stopped):
            table.replace(members)
    again = GoldTables(spark, scratch)
    again.ensure()
    assert again.dims[OFFENCE.name].read().count() == members.count()


def test_stopped_fact_merge_doubles_no_fact(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    current = read_current(spark, folder).where("case_id is not null")
    clean, broken = GoldTables(spark, f"{scratch}/a").seed(folder), GoldTables(spark, f"{scratch}/b").seed(folder)
    run_gold(clean, current, DEFAULT_RUN_TS, compact=False)
    swap = type(broken.fact)._swap

    def half(self, manifest, on_swapped=None):
        monkeypatch.setattr(type(self), "_swap", swap)
        stop_at_rename(monkeypatch, 5)
        swap(self, manifest, on_swapped)
    with monkeypatch.context():
        rename = FileSystem.rename
        monkeypatch.setattr(type(broken.fact), "_swap", half)
        with pytest.raises(Stopped):
            run_gold(broken, current, DEFAULT_RUN_TS, compact=False)
        monkeypatch.setattr(FileSystem, "rename", rename)
    run_gold(broken, current, DEFAULT_RUN_TS, compact=False)
    assert broken.fact.pending() == []
    ids = lambda gold: sorted(r.case_id or "" for r in gold.fact.read().select("case_id").collect())
    assert ids(broken) == ids(clean)


def test_a_managed_table_of_the_same_name_survives(spark, scratch):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS kept_apart")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_apart.cases")
    table = silver.current_table(spark, f"{scratch}/t")
    table.create(read_current(spark, data_dir("sf0.001")))
    with pytest.raises(ValueError):
        register_table(spark, "kept_apart", "cases", table)
    assert spark.table("kept_apart.cases").count() == 3
    spark.sql("DROP TABLE kept_apart.cases")


def test_load_without_dedup_fails_on_a_repeated_stored_case(spark):
    with pytest.raises(MergeConflictError):
        silver.load_cases_without_dedup(spark, data_dir("sf0.001"))


def test_quality_gate_lets_only_valid_rows_through(spark):
    folder = data_dir("sf0.001")
    loaded = silver.load_validated_cases(spark, folder)
    before = read_current(spark, folder).where("case_id is null").count()
    assert loaded.where("case_id is null or case_id = ''").count() == before
    with pytest.raises(ValueError):
        silver.load_validated_cases(spark, folder, quarantine=False)


def test_quarantine_rates_add_up(spark):
    folder = data_dir("sf0.001")
    rates = feed_reports.quarantine_rates_by_folder(spark, folder).toPandas()
    assert rates.quarantined.sum() == silver.quarantine_invalid_rows(spark, folder).count()
    assert rates["rows"].sum() == read_feed(spark, folder).count()


def test_sketch_counts_small_and_large_groups(spark, scratch):
    """Case ids made up here, with an empty one that counts and a NULL that doesn't."""
    rows = spark.createDataFrame([(1, "one", ""), (1, "one", None), (1, "small", " "), (1, "none", None)], "batch_id int, folder string, case_id string")
    rows = rows.union(spark.range(20_000).selectExpr("1", "'big'", "concat('C', id)")).union(spark.range(20).selectExpr("1", "'small'", "concat('C', id % 18)"))
    rows.write.parquet(f"{scratch}/case_feed.parquet")
    got = {r.folder: r.approx_cases for r in feed_reports.approx_distinct_cases_by_folder(spark, scratch).collect()}
    assert got["one"] == 1 and got["small"] == 19 and got["none"] == 0 and abs(got["big"] - 20_000) < 400


def test_another_external_table_keeps_its_name(spark, scratch):
    rows = read_current(spark, data_dir("sf0.001"))
    first, second = (silver.current_table(spark, f"{scratch}/{name}") for name in "ab")
    first.create(rows)
    second.create(rows.limit(5))
    register_table(spark, "kept_outside", "cases", first)
    with pytest.raises(ValueError):
        register_table(spark, "kept_outside", "cases", second)
    register_table(spark, "kept_outside", "cases", first)
    assert spark.table("kept_outside.cases").count() == rows.count()


def test_a_merge_keeps_the_catalog_in_step(spark, scratch):
    folder = data_dir("sf0.001")
    table = silver.current_table(spark, f"{scratch}/t")
    table.create(read_current(spark, folder))
    register_table(spark, "merged_into", "cases", table)
    outcome = silver.apply_batch(table, read_feed(spark, folder), 1, DEFAULT_RUN_TS)
    assert outcome.emptied
    named = spark.table("merged_into.cases").select(*table.schema.fieldNames())
    assert named.exceptAll(table.read()).isEmpty() and named.count() == table.read().count()


def test_few_but_wide_rows_are_not_broadcast(spark):
    wide = spark.range(40).selectExpr("id", "repeat('x', 100000) as text").checkpoint()
    assert not fits_broadcast(wide, 1_000_000) and fits_broadcast(wide.select("id"), 1_000_000)
