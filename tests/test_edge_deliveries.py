"""The silver and gold loads on two hand-written deliveries, checked row by row."""

from __future__ import annotations

import datetime as dt

import pytest

from edge_rows import BATCH_1, BATCH_2, feed
from casestar.model import CURRENT_COLUMNS, DIMENSIONS
from casestar.plans.gold import GoldTables, run_gold
from casestar.plans.silver import apply_batch, batch_source, current_table, initial_rows

UTC = dt.timezone.utc
R1 = dt.datetime(2025, 2, 1, 2, 0, tzinfo=UTC)
R2 = dt.datetime(2025, 3, 1, 2, 0, tzinfo=UTC)
D = dt.date


def ts(y, m, d, h, mi):
    return dt.datetime(y, m, d, h, mi)


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


SILVER_1 = {
    "A1": ("London", "Theft", "18-24", "Male", "White", D(2024, 1, 15), D(2024, 1, 20), "Convicted", ts(2024, 1, 20, 10, 0), 2024, 1),
    "A2": ("North West", "Fraud", "Unknown", "Unknown", "Asian", D(2024, 3, 31), None, "Open", ts(2024, 3, 31, 8, 0), 2024, 3),
    "A3": ("North_west", "theft", "25-34", "Non-binary", "Black", D(2024, 2, 1), D(2024, 2, 29), "Acquitted", None, 2024, 2),
    "A4": ("", None, "35-44", "Female", "White", None, D(2024, 1, 10), "Dismissed", ts(2024, 3, 1, 12, 0), None, None),
    "A5": ("Yorkshire", "Theft", "18-24", "Male", "White", D(2024, 2, 5), None, "Open", ts(2024, 2, 5, 12, 0), 2024, 2),
}
SILVER_2 = dict(SILVER_1)
SILVER_2.update({
    "A2": ("North West", "Fraud", "25-34", "Female", "Asian", D(2024, 2, 2), D(2024, 3, 5), "Convicted", ts(2024, 4, 2, 8, 0), 2024, 2),
    "A3": ("North_west", "theft", "25-34", "Non-binary", "Black", D(2024, 2, 1), None, "Open", ts(2024, 1, 1, 0, 0), 2024, 2),
    "A6": ("South East", "Arson", "18-24", "Male", "White", D(2024, 1, 8), None, "Open", ts(2024, 3, 6, 9, 0), 2024, 1),
})
AUDIT_2 = {"A1": (R1, R1), "A2": (R1, R2), "A3": (R1, R2), "A4": (R1, R1), "A5": (R1, R1), "A6": (R2, R2)}

FACT_1 = {
    "A1": (1, 2, 2, 1, 20240115, 20240120),
    "A2": (4, 1, 4, 2, 20240331, None),
    "A3": (2, 3, 1, 3, 20240201, 20240229),
    "A4": (3, None, 3, None, None, None),
    "A5": (1, 2, 4, 4, 20240205, None),
}
FACT_2 = dict(FACT_1)
FACT_2.update({
    "A2": (5, 1, 2, 2, 20240202, 20240305),
    "A3": (2, 3, 4, 3, 20240201, None),
    "A6": (1, 4, 4, 5, 20240108, None),
})

MEMBERS_2 = {
    "demographic": [(1, "18-24", "Male", "White"), (2, "25-34", "Non-binary", "Black"), (3, "35-44", "Female", "White"),
                    (4, "Unknown", "Unknown", "Asian"), (5, "25-34", "Female", "Asian")],
    "offence": [(1, "Fraud"), (2, "Theft"), (3, "theft"), (4, "Arson")],
    "outcome": [(1, "Acquitted"), (2, "Convicted"), (3, "Dismissed"), (4, "Open")],
    "region": [(1, "London"), (2, "North West"), (3, "North_west"), (4, "Yorkshire"), (5, "South East")],
}


def silver_rows(table):
    out = {}
    for r in table.read().collect():
        d = r.asDict()
        out[d["case_id"]] = d
    return out


def content(d):
    return tuple(d[c] for c in CURRENT_COLUMNS[1:12])


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    rows = feed(spark, [(1, BATCH_1), (2, BATCH_2)])
    table = current_table(spark, f"{root}/silver/case_current")
    table.create(initial_rows(rows, 1, R1))
    gold = GoldTables(spark, f"{root}/gold")
    run_gold(gold, table.read(), R1)
    after_1 = {"silver": silver_rows(table), "fact": {r["case_id"]: r for r in gold.fact.read().collect()},
               "calendar": gold.calendar.read().count(), "partitions": set(table.partitions())}
    outcome = apply_batch(table, rows, 2, R2)
    run_gold(gold, table.read(), R2)
    return {"rows": rows, "table": table, "gold": gold, "after_1": after_1, "outcome": outcome}


def test_first_load(loads):
    got = loads["after_1"]["silver"]
    assert {k: content(v) for k, v in got.items()} == SILVER_1
    assert all(v["created_ts"] == v["modified_ts"] == naive(R1) for v in got.values())


def test_second_load(loads):
    got = silver_rows(loads["table"])
    assert {k: content(v) for k, v in got.items()} == SILVER_2
    assert {k: (v["created_ts"], v["modified_ts"]) for k, v in got.items()} == \
        {k: (naive(a), naive(b)) for k, (a, b) in AUDIT_2.items()}
    assert loads["outcome"].inserted == 1 and loads["outcome"].updated == 2


def test_moved_row_leaves_its_partition(loads):
    assert (2024, 3) in loads["after_1"]["partitions"]
    assert (2024, 3) not in set(loads["table"].partitions())
    assert (2024, 3) in [tuple(p) for p in loads["outcome"].emptied]


def test_dimensions_follow_load_order(loads):
    gold = loads["gold"]
    for d in DIMENSIONS:
        got = sorted(tuple(r) for r in gold.dims[d.name].read().collect())
        assert got == sorted(MEMBERS_2[d.name]), d.name


def test_calendar_is_rebuilt(loads):
    assert loads["after_1"]["calendar"] == 77
    cal = loads["gold"].calendar.read()
    assert cal.count() == 58
    assert cal.agg({"date": "min"}).first()[0] == D(2024, 1, 8)


def fact_keys(r):
    return (r["demographic_key"], r["offence_key"], r["outcome_key"], r["region_key"],
            r["charge_date_key"], r["resolution_date_key"])


def test_fact_keys(loads):
    assert {k: fact_keys(v) for k, v in loads["after_1"]["fact"].items()} == FACT_1
    now = {r["case_id"]: r for r in loads["gold"].fact.read().collect()}
    assert {k: fact_keys(v) for k, v in now.items()} == FACT_2


def test_replaying_a_delivery_changes_nothing(spark, loads, tmp_path):
    table = current_table(spark, str(tmp_path / "copy"))
    table.create(loads["table"].read())
    before = sorted(tuple(r) for r in table.read().collect())
    again = apply_batch(table, loads["rows"], 2, R2)
    assert again.inserted == 0 and again.updated == 0
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_newest_row_per_case_law(spark, loads):
    src = batch_source(loads["rows"], 1)
    assert src.count() == src.select("case_id").distinct().count() == 5
