"""Reference SQL (DuckDB dialect) stating what the gold jobs return."""

from __future__ import annotations

from casestar.plans.silver_sql import ts_sql

RUN = ts_sql("2025-03-01 02:00:00")

BOUNDS = """b AS (SELECT min(charge_date) AS lo, greatest(max(charge_date), max(resolution_date)) AS hi
  FROM case_current)"""

CALENDAR = f"""WITH {BOUNDS},
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b
      WHERE lo IS NOT NULL AND lo <= hi)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(strftime(d, '%Y%m') AS INTEGER) AS month_year_key, strftime(d, '%b %Y') AS month_year,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM d"""


def new_single_members(table: str, key: str, value: str, members: str) -> str:
    """Existing members plus the new non-blank values of case_current, keyed after the maximum."""
    return f"""SELECT {key}, {value} FROM {members}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {members}) + row_number() OVER (ORDER BY v) AS {key}, v AS {value}
FROM (SELECT DISTINCT {value} AS v FROM {table} WHERE {value} IS NOT NULL AND {value} <> '') c
WHERE NOT EXISTS (SELECT 1 FROM {members} m WHERE m.{value} = c.v)"""


def new_demographic_members(table: str, members: str) -> str:
    return f"""SELECT demographic_key, age_group, gender, ethnicity FROM {members}
UNION ALL
SELECT (SELECT coalesce(max(demographic_key), 0) FROM {members})
         + row_number() OVER (ORDER BY a ASC NULLS FIRST, g ASC NULLS FIRST, e ASC NULLS FIRST),
       a, g, e
FROM (SELECT DISTINCT age_group AS a, gender AS g, ethnicity AS e FROM {table}) c
WHERE NOT EXISTS (SELECT 1 FROM {members} m WHERE m.age_group IS NOT DISTINCT FROM c.a
                  AND m.gender IS NOT DISTINCT FROM c.g AND m.ethnicity IS NOT DISTINCT FROM c.e)"""


EXTENDED_OFFENCE_MEMBERS = new_single_members("case_current", "offence_key", "offence_type", "offence_members")
EXTENDED_OUTCOME_MEMBERS = new_single_members("case_current", "outcome_key", "outcome", "outcome_members")
EXTENDED_REGION_MEMBERS = new_single_members("case_current", "region_key", "region", "region_members")
EXTENDED_DEMOGRAPHIC_MEMBERS = new_demographic_members("case_current", "demographic_members")

EMPTY = {
    "offence": "(SELECT CAST(NULL AS BIGINT) AS offence_key, CAST(NULL AS VARCHAR) AS offence_type WHERE false)",
    "outcome": "(SELECT CAST(NULL AS BIGINT) AS outcome_key, CAST(NULL AS VARCHAR) AS outcome WHERE false)",
    "region": "(SELECT CAST(NULL AS BIGINT) AS region_key, CAST(NULL AS VARCHAR) AS region WHERE false)",
    "demographic": ("(SELECT CAST(NULL AS BIGINT) AS demographic_key, CAST(NULL AS VARCHAR) AS age_group, "
                    "CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS ethnicity WHERE false)"),
}


def _key(col: str) -> str:
    return (f"CASE WHEN c.{col} BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b) "
            f"THEN CAST(strftime(c.{col}, '%Y%m%d') AS INTEGER) END")


def fact_rows(offence: str, outcome: str, region: str, demographic: str, run: str = RUN) -> str:
    """Fact rows of case_current against the given member sets and the calendar bounds."""
    return f"""SELECT c.case_id, d.demographic_key, o.offence_key, u.outcome_key, r.region_key,
       {_key('charge_date')} AS charge_date_key, {_key('resolution_date')} AS resolution_date_key,
       c.source_modified_ts, {run} AS created_ts, {run} AS modified_ts,
       CAST(year(c.charge_date) AS INTEGER) AS charge_year, CAST(month(c.charge_date) AS INTEGER) AS charge_month
FROM case_current c
LEFT JOIN ({demographic}) d ON d.age_group IS NOT DISTINCT FROM c.age_group AND d.gender IS NOT DISTINCT FROM c.gender
                          AND d.ethnicity IS NOT DISTINCT FROM c.ethnicity
LEFT JOIN ({offence}) o ON o.offence_type = c.offence_type AND c.offence_type <> ''
LEFT JOIN ({outcome}) u ON u.outcome = c.outcome AND c.outcome <> ''
LEFT JOIN ({region}) r ON r.region = c.region AND c.region <> ''"""


CASE_FACT_ROWS = f"""WITH {BOUNDS}
{fact_rows('SELECT * FROM offence_members', 'SELECT * FROM outcome_members', 'SELECT * FROM region_members',
           'SELECT * FROM demographic_members')}"""

INITIAL_FACT_ROWS = f"""WITH {BOUNDS}
{fact_rows(new_single_members('case_current', 'offence_key', 'offence_type', EMPTY['offence']),
           new_single_members('case_current', 'outcome_key', 'outcome', EMPTY['outcome']),
           new_single_members('case_current', 'region_key', 'region', EMPTY['region']),
           new_demographic_members('case_current', EMPTY['demographic']))}"""

FACT_COLS = ["case_id", "demographic_key", "offence_key", "outcome_key", "region_key", "charge_date_key",
             "resolution_date_key", "source_modified_ts", "created_ts", "modified_ts", "charge_year", "charge_month"]


def _newest_rows(source: str) -> str:
    """``src``, the rows of ``source``, and ``best``, the newest of each case."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in FACT_COLS if c not in ("case_id", "source_modified_ts"))
    return f"""src AS ({source}),
best AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY source_modified_ts DESC NULLS LAST, {order}) AS rn
  FROM src WHERE case_id IS NOT NULL) WHERE rn = 1)"""


def _merged_fact(source: str, run: str = RUN) -> str:
    """case_fact_prior after merging ``source``: each stored row once, updated by the
    newest source row of its case when that is newer; unmatched source rows inserted."""
    cols = []
    for c in FACT_COLS:
        if c == "created_ts":
            cols.append("t.created_ts")
        elif c == "modified_ts":
            cols.append(f"CASE WHEN upd THEN {run} ELSE t.modified_ts END AS modified_ts")
        elif c == "case_id":
            cols.append("t.case_id")
        else:
            cols.append(f"CASE WHEN upd THEN s_row.{c} ELSE t.{c} END AS {c}")
    return f"""{_newest_rows(source)},
kept AS (
  SELECT t.*,
         coalesce(s.source_modified_ts IS NOT NULL AND (t.source_modified_ts IS NULL
                  OR s.source_modified_ts > t.source_modified_ts), false) AS upd,
         s AS s_row
  FROM case_fact_prior t LEFT JOIN best s ON t.case_id = s.case_id)
SELECT {", ".join(cols)} FROM kept t
UNION ALL
SELECT s.case_id, s.demographic_key, s.offence_key, s.outcome_key, s.region_key, s.charge_date_key,
       s.resolution_date_key, s.source_modified_ts, {run}, {run}, s.charge_year, s.charge_month
FROM src s WHERE NOT EXISTS (SELECT 1 FROM case_fact_prior t WHERE t.case_id = s.case_id)"""


def gold_fact_after_merge(run: str = RUN) -> str:
    """case_fact_prior after one gold run at ``run`` over case_current and the dimensions."""
    facts = fact_rows(EXTENDED_OFFENCE_MEMBERS, EXTENDED_OUTCOME_MEMBERS, EXTENDED_REGION_MEMBERS,
                      EXTENDED_DEMOGRAPHIC_MEMBERS, run)
    return f"""WITH {BOUNDS},
{_merged_fact(facts, run)}"""


GOLD_FACT_AFTER_MERGE = gold_fact_after_merge()

_REPAIRED = [c for c in FACT_COLS if c not in ("case_id", "created_ts", "modified_ts")]
_WRONG = "s.case_id IS NOT NULL AND (" + " OR ".join(f"t.{c} IS DISTINCT FROM s.{c}" for c in _REPAIRED) + ")"

REPAIRED_FACT_ROWS = f"""WITH {BOUNDS},
{_newest_rows(fact_rows(EXTENDED_OFFENCE_MEMBERS, EXTENDED_OUTCOME_MEMBERS, EXTENDED_REGION_MEMBERS, EXTENDED_DEMOGRAPHIC_MEMBERS))}
SELECT t.case_id, {", ".join(f"CASE WHEN {_WRONG} THEN s.{c} ELSE t.{c} END AS {c}" for c in _REPAIRED[:7])}, t.created_ts,
       CASE WHEN {_WRONG} THEN {RUN} ELSE t.modified_ts END AS modified_ts,
       {", ".join(f"CASE WHEN {_WRONG} THEN s.{c} ELSE t.{c} END AS {c}" for c in _REPAIRED[7:])}
FROM case_fact_prior t LEFT JOIN best s ON t.case_id = s.case_id"""

FIRST_DEMOGRAPHIC_MEMBERS = """SELECT demographic_key, age_group, gender, ethnicity FROM demographic_members
ORDER BY demographic_key LIMIT 20"""

CHARGE_MONTH_FACT_COUNTS = """SELECT charge_year, charge_month, count(*) AS fact_count FROM case_fact_prior
GROUP BY ALL ORDER BY charge_year ASC NULLS FIRST, charge_month ASC NULLS FIRST"""
