"""Jobs whose result plain SQL cannot state exactly: approximate estimates
against exact values, landed files against their rows, and the orchestrated
run against its stages composed in DuckDB."""

from __future__ import annotations

import os

import duckdb

from compare import duck
from conftest import data_dir
from casestar.plans import feed_reports, star_reports

SF = data_dir("sf0.001")
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


def test_distinct_case_estimates_are_within_five_percent(spark):
    for folder in FOLDERS:
        got = {(r["batch_id"], r["folder"]): r["approx_cases"]
               for r in feed_reports.approx_distinct_cases_by_folder(spark, data_dir(folder)).collect()}
        exact = dict(((b, f), n) for b, f, n in duck(data_dir(folder)).execute(
            "SELECT batch_id, folder, count(DISTINCT trim(case_id, ' ')) FROM case_feed GROUP BY ALL").fetchall())
        assert set(got) == set(exact)
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quantile_estimates_are_within_the_rank_band(spark):
    for folder in FOLDERS:
        con = duck(data_dir(folder))
        rows = con.execute("""SELECT offence_type, list(resolution_date - charge_date ORDER BY resolution_date - charge_date)
                              FROM case_current WHERE charge_date IS NOT NULL AND resolution_date IS NOT NULL
                              GROUP BY ALL""").fetchall()
        days = {o: d for o, d in rows}
        for r in star_reports.approx_resolution_days_quantiles(spark, data_dir(folder)).collect():
            values = days[r["offence_type"]]
            n = len(values)
            assert r["resolved_cases"] == n
            for q, est in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
                ranks = [i + 1 for i, v in enumerate(values) if v == est]
                assert ranks, (r["offence_type"], q, est)
                assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r["offence_type"], q, est)
