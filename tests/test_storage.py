"""Partition swaps, interrupted runs, compaction and the CSV raw zone."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from casestar.model import DEFAULT_RUN_TS
from casestar.plans.silver import apply_batch, current_table, run_label, upsert_current_cases
from casestar.session import shared_root
from casestar.sources.tables import read_current, read_feed

SF = data_dir("sf0.001")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def seeded(spark, path):
    table = current_table(spark, path)
    table.create(read_current(spark, SF))
    return table


def files_by_partition(table):
    out = {}
    for p in table.partitions():
        rel = "/".join(f"{n}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for n, v in zip(table.partition_by, p))
        out[p] = sorted(n for n, _ in table.fs.list_files(f"{table.path}/{rel}"))
    return out


class Stop(RuntimeError):
    pass


def test_untouched_partitions_keep_their_files(spark, scratch):
    table = seeded(spark, f"{scratch}/t")
    before = files_by_partition(table)
    outcome = apply_batch(table, read_feed(spark, SF), 2, DEFAULT_RUN_TS)
    after = files_by_partition(table)
    touched = set(outcome.affected)
    kept = [p for p in before if p not in touched]
    assert kept, "expected some partitions the delivery does not touch"
    for p in kept:
        assert after[p] == before[p]
    for p in outcome.emptied:
        assert p not in after


def test_interrupted_swap_is_finished_on_restart(spark, scratch):
    clean = rows_of(upsert_current_cases(spark, SF))
    table = seeded(spark, f"{scratch}/t")
    feed = read_feed(spark, SF)
    seen = []

    def stop(values):
        seen.append(values)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Stop):
        apply_batch(table, feed, 2, DEFAULT_RUN_TS, on_swapped=stop)
    assert table.pending(), "the stopped run leaves its manifest"
    assert os.path.isdir(f"{scratch}/t/_staging"), "staged partitions are kept until swapped"
    assert apply_batch(table, feed, 2, DEFAULT_RUN_TS) is None
    assert not table.pending()
    assert run_label(2, DEFAULT_RUN_TS) in table.commits()
    assert rows_of(table.read()) == clean


# Values made up for the test: padding, tabs, no-break spaces, quotes, commas
# and line breaks must survive the raw zone byte for byte.
AWKWARD = [
    (" C1 ", "  london ", "Theft, minor", "18-24", '"quoted"', "a\tb", "01/02/2024", "", "Open", "01/02/2024 10:00"),
    ("C2", "York ", "line\nbreak", None, "", "x", None, None, None, None),
    ("C3", "", "", "", "", "", "", "", "", ""),
]


def test_run_label_names_batch_and_time():
    assert run_label(3, dt.datetime(2025, 4, 1, 2, 0, tzinfo=dt.timezone.utc)) == "batch=3 run=2025-04-01T02:00:00+00:00"


def test_partition_filter_prunes(spark, scratch):
    from casestar.sources.store import partition_filter

    table = seeded(spark, f"{scratch}/t")
    plan = table.read().filter(partition_filter(["charge_year", "charge_month"], [(2024, 1), (None, None)]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "charge_year" in text
    years = {r[0] for r in plan.select("charge_year").distinct().collect()}
    assert years <= {2024, None}
    assert plan.filter(F.col("charge_month").isNotNull() & (F.col("charge_month") != 1)).count() == 0


class ClusterWithoutSharedFolder:
    """What the choice of a folder asks of a session; the names are made up."""

    def __init__(self, warehouse: str):
        self.sparkContext = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
        self.conf = SimpleNamespace(get=lambda key, default=None: warehouse if key == "spark.sql.warehouse.dir" else default)


def test_a_cluster_never_shares_a_local_folder():
    for local in ("/tmp/warehouse", "file:/tmp/warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(ClusterWithoutSharedFolder(local))
    assert shared_root(ClusterWithoutSharedFolder("hdfs://name/warehouse/")) == "hdfs://name/warehouse"
