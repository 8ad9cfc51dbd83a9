"""The version-gated merge against a plain-Python statement of the rule, on
random small tables, and its laws: a replay changes nothing, versions never
fall, creation times and insert-only columns never change."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casestar.operators.merge import upsert_newer

UTC = dt.timezone.utc
RUN = dt.datetime(2025, 3, 1, 2, 0, tzinfo=UTC)
OLD = dt.datetime(2024, 1, 1, 0, 0)
SCHEMA_T = "k string, v timestamp, a string, e string, created_ts timestamp, modified_ts timestamp"
SCHEMA_S = "k string, v timestamp, a string, e string"

keys = st.sampled_from(["k1", "k2", "k3", "k4", None])
versions = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2024, 6, 1, h, 0)))
texts = st.sampled_from(["x", "y", "", None])
target_rows = st.lists(st.tuples(keys, versions, texts, texts), max_size=6).map(
    lambda rows: [r for i, r in enumerate(rows) if r[0] is None or r[0] not in [x[0] for x in rows[:i]]])
source_rows = st.lists(st.tuples(keys, versions, texts, texts), max_size=6).map(
    lambda rows: [r for i, r in enumerate(rows) if r[0] is None or r[0] not in [x[0] for x in rows[:i]]])


def brute_force(target, source):
    """The rule, row by row: keyed matches by equality, NULL keys never match."""
    run = RUN.replace(tzinfo=None)
    out = []
    by_key = {s[0]: s for s in source if s[0] is not None}
    for t in target:
        s = by_key.get(t[0]) if t[0] is not None else None
        if s is not None and s[1] is not None and (t[1] is None or s[1] > t[1]):
            out.append((t[0], s[1], s[2], t[3], t[4], run))
        else:
            out.append(t)
    stored = {t[0] for t in target if t[0] is not None}
    for s in source:
        if s[0] is None or s[0] not in stored:
            out.append((*s, run, run))
    return sorted(out, key=repr)


def run_merge(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA_T)
    s = spark.createDataFrame(source, SCHEMA_S)
    merged = upsert_newer(t, s, key="k", version="v", update_columns=["v", "a"], run_ts=RUN)
    return sorted((tuple(r) for r in merged.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows, source_rows)
def test_merge_matches_the_rule(spark, target, source):
    target = [(*r, OLD, OLD) for r in target]
    got = run_merge(spark, target, source)
    assert got == brute_force(target, source)
    again = run_merge(spark, got, [s for s in source if s[0] is not None])
    assert again == got, "merging the same keyed rows again changes nothing"
    stored = {t[0]: t for t in target if t[0] is not None}
    for row in got:
        old = stored.get(row[0])
        if old is not None:
            assert row[4] == old[4] and row[3] == old[3]
            assert old[1] is None or (row[1] is not None and row[1] >= old[1])
