"""Reference SQL (DuckDB dialect) stating what the silver jobs return.

Each constant is one statement over the input tables registered as views
under their names; tests compare the Spark jobs with them. Spark's
``initcap`` is spelled out word by word, trimming is of U+0020 only, and a
date or version must have exactly the day-first shape before it is parsed.
"""

from __future__ import annotations


def title_case_sql(x: str) -> str:
    """Upper-case the first character of each space-separated word, lower the rest."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END")


def _minute(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({x}, '%d/%m/%Y %H:%M')) END")


def _default(x: str, d: str) -> str:
    return f"coalesce(nullif(trim({x}, ' '), ''), '{d}')"


def clean_select(source: str) -> str:
    """Cleansed rows of ``source`` (a table or parenthesised query with the feed columns)."""
    return f"""
  SELECT trim(case_id, ' ') AS case_id,
         {title_case_sql("trim(region, ' ')")} AS region,
         trim(offence_type, ' ') AS offence_type,
         {_default('age_group', 'Unknown')} AS age_group,
         {title_case_sql(_default('gender', 'Unknown'))} AS gender,
         {title_case_sql(_default('ethnicity', 'Unknown'))} AS ethnicity,
         {_date('charge_date')} AS charge_date,
         {_date('resolution_date')} AS resolution_date,
         {_default('outcome', 'Open')} AS outcome,
         {_minute('source_modified_ts')} AS source_modified_ts,
         batch_id, folder, file_name, line_no
  FROM {source}"""


CLEAN_SELECT = clean_select("case_feed")

CLEAN_COLS = ("case_id, region, offence_type, age_group, gender, ethnicity, charge_date, resolution_date, "
              "outcome, source_modified_ts, charge_year, charge_month")

def clean_cte(source: str = "case_feed") -> str:
    return f"""c0 AS ({clean_select(source)}),
clean AS (SELECT c0.*, CAST(year(charge_date) AS INTEGER) AS charge_year,
                 CAST(month(charge_date) AS INTEGER) AS charge_month FROM c0)"""


CLEAN_CTE = clean_cte()

TIE_ORDER = ("source_modified_ts DESC NULLS LAST, region ASC NULLS LAST, offence_type ASC NULLS LAST, "
             "age_group ASC NULLS LAST, gender ASC NULLS LAST, ethnicity ASC NULLS LAST, "
             "charge_date ASC NULLS LAST, resolution_date ASC NULLS LAST, outcome ASC NULLS LAST")

def latest_cte(source: str = "case_feed") -> str:
    return f"""{clean_cte(source)},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, case_id ORDER BY {TIE_ORDER}) AS rn FROM clean
  ) WHERE rn = 1)"""


LATEST_CTE = latest_cte()

CURRENT_COLS = CLEAN_COLS + ", created_ts, modified_ts"

CLEANSED_FEED_ROWS = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, batch_id, file_name, line_no FROM clean"""

LATEST_VERSION_PER_CASE = f"""WITH {LATEST_CTE}
SELECT batch_id, {CLEAN_COLS} FROM latest"""


def ts_sql(iso: str) -> str:
    return f"TIMESTAMPTZ '{iso}+00'"


def merge_decision_cte(batch: int) -> str:
    return f"""{LATEST_CTE},
s AS (SELECT {CLEAN_COLS} FROM latest WHERE batch_id = {batch}),
d AS (
  SELECT s.case_id, s.source_modified_ts AS source_version, t.source_modified_ts AS target_version,
         CASE WHEN t.present IS NULL THEN 'insert'
              WHEN s.source_modified_ts IS NULL THEN 'skip_null_version'
              WHEN t.source_modified_ts IS NULL OR s.source_modified_ts > t.source_modified_ts THEN 'update'
              ELSE 'skip_not_newer' END AS decision
  FROM s LEFT JOIN (SELECT *, true AS present FROM case_current) t ON s.case_id = t.case_id)"""


def merged_cte(batch: int, run_iso: str, feed: str = "case_feed", null_safe: bool = False) -> str:
    """The rows of case_current after merging delivery ``batch`` at ``run_iso``."""
    r = ts_sql(run_iso)
    upd = ["region", "offence_type", "age_group", "gender", "outcome", "charge_date", "resolution_date",
           "source_modified_ts", "charge_year", "charge_month"]
    cols = []
    for c in CURRENT_COLS.split(", "):
        if c == "created_ts":
            cols.append(f"CASE WHEN ch = 'insert' THEN {r} ELSE t_created_ts END AS created_ts")
        elif c == "modified_ts":
            cols.append(f"CASE WHEN ch IS NOT NULL THEN {r} ELSE t_modified_ts END AS modified_ts")
        elif c in upd:
            cols.append(f"CASE WHEN ch IS NOT NULL THEN s_{c} ELSE t_{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN ch = 'insert' THEN s_{c} ELSE t_{c} END AS {c}")
    s_cols = ", ".join(f"{c} AS s_{c}" for c in CLEAN_COLS.split(", "))
    t_cols = ", ".join(f"{c} AS t_{c}" for c in CURRENT_COLS.split(", "))
    src = f"SELECT {CLEAN_COLS} FROM latest WHERE batch_id = {batch}"
    match = "t_case_id IS NOT DISTINCT FROM s_case_id" if null_safe else "t_case_id = s_case_id"
    return f"""{latest_cte(feed)},
s AS (SELECT {s_cols}, true AS s_present FROM ({src})),
t AS (SELECT {t_cols}, true AS t_present FROM case_current),
j AS (
  SELECT s.*, t.*,
         CASE WHEN t_present IS NULL THEN 'insert'
              WHEN s_present IS NULL THEN NULL
              WHEN s_source_modified_ts IS NOT NULL AND (t_source_modified_ts IS NULL
                   OR s_source_modified_ts > t_source_modified_ts) THEN 'update' END AS ch
  FROM t FULL OUTER JOIN s ON {match}),
merged AS (SELECT {", ".join(cols)}, ch FROM j)"""


MERGE_DECISIONS = f"""WITH {merge_decision_cte(2)}
SELECT case_id, source_version, target_version, decision FROM d"""

NEWER_THAN_CURRENT = f"""WITH {merge_decision_cte(2)}
SELECT case_id, source_version, target_version FROM d WHERE decision = 'update'"""

UPSERTED_CURRENT_CASES = f"""WITH {merged_cte(2, '2025-03-01 02:00:00')}
SELECT {CURRENT_COLS} FROM merged"""

CHANGED_CASE_ROWS = f"""WITH {merged_cte(2, '2025-03-01 02:00:00')}
SELECT {CURRENT_COLS}, ch AS change_type FROM merged WHERE ch IS NOT NULL"""

PARTITION_MOVES = f"""WITH {LATEST_CTE},
s AS (SELECT * FROM latest WHERE batch_id = 1)
SELECT s.case_id, t.charge_year AS old_year, t.charge_month AS old_month,
       s.charge_year AS new_year, s.charge_month AS new_month
FROM s JOIN case_current t ON s.case_id = t.case_id
WHERE s.source_modified_ts IS NOT NULL
  AND (t.source_modified_ts IS NULL OR s.source_modified_ts > t.source_modified_ts)
  AND NOT (s.charge_year IS NOT DISTINCT FROM t.charge_year AND s.charge_month IS NOT DISTINCT FROM t.charge_month)"""

EMPTIED_PARTITIONS = f"""WITH {merged_cte(1, '2025-03-01 02:00:00')},
before AS (SELECT charge_year, charge_month, count(*) AS rows_before FROM case_current GROUP BY ALL)
SELECT b.charge_year, b.charge_month, b.rows_before FROM before b
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.charge_year IS NOT DISTINCT FROM b.charge_year
                  AND m.charge_month IS NOT DISTINCT FROM b.charge_month)"""

EQUAL_VERSION_CONFLICTS = f"""WITH {LATEST_CTE},
s AS (SELECT * FROM latest WHERE batch_id = 2 AND case_id IS NOT NULL AND source_modified_ts IS NOT NULL),
j AS (
  SELECT s.case_id, s.source_modified_ts AS version,
         list_filter([
           CASE WHEN s.region IS DISTINCT FROM t.region THEN 'region' END,
           CASE WHEN s.offence_type IS DISTINCT FROM t.offence_type THEN 'offence_type' END,
           CASE WHEN s.age_group IS DISTINCT FROM t.age_group THEN 'age_group' END,
           CASE WHEN s.gender IS DISTINCT FROM t.gender THEN 'gender' END,
           CASE WHEN s.outcome IS DISTINCT FROM t.outcome THEN 'outcome' END,
           CASE WHEN s.charge_date IS DISTINCT FROM t.charge_date THEN 'charge_date' END,
           CASE WHEN s.resolution_date IS DISTINCT FROM t.resolution_date THEN 'resolution_date' END
         ], lambda x: x IS NOT NULL) AS differing_columns
  FROM s JOIN case_current t ON s.case_id = t.case_id AND s.source_modified_ts = t.source_modified_ts)
SELECT case_id, version, differing_columns FROM j WHERE len(differing_columns) > 0"""

STALE_ETHNICITY_CASES = f"""WITH {LATEST_CTE},
s AS (SELECT * FROM latest WHERE batch_id = 2)
SELECT s.case_id, t.ethnicity AS stored_ethnicity, s.ethnicity AS delivered_ethnicity
FROM s JOIN case_current t ON s.case_id = t.case_id
WHERE s.source_modified_ts IS NOT NULL
  AND (t.source_modified_ts IS NULL OR s.source_modified_ts > t.source_modified_ts)
  AND s.ethnicity IS DISTINCT FROM t.ethnicity"""

INITIAL_LOAD_CASES = f"""WITH {LATEST_CTE}
SELECT {CLEAN_COLS}, {ts_sql('2025-02-01 02:00:00')} AS created_ts, {ts_sql('2025-02-01 02:00:00')} AS modified_ts
FROM latest WHERE batch_id = 1"""

_PRESENT = "(x IS NOT NULL AND trim(x, ' ') <> '')"


def _bad(col: str, parsed: str) -> str:
    return f"({_PRESENT.replace('x', col)} AND {parsed} IS NULL)"


INVALID_REASON_CTE = f"""r AS (
  SELECT *,
    CASE WHEN case_id IS NULL OR trim(case_id, ' ') = '' THEN 'missing_case_id'
         WHEN {_bad('charge_date', _date('charge_date'))} THEN 'bad_charge_date'
         WHEN {_bad('resolution_date', _date('resolution_date'))} THEN 'bad_resolution_date'
         WHEN {_bad('source_modified_ts', _minute('source_modified_ts'))} THEN 'bad_version' END AS reason
  FROM case_feed)"""

QUARANTINED_ROWS = f"""WITH {INVALID_REASON_CTE}
SELECT batch_id, file_name, line_no, reason, case_id, region, offence_type, age_group, gender, ethnicity,
       charge_date, resolution_date, outcome, source_modified_ts
FROM r WHERE reason IS NOT NULL"""

REGION_MONTH_CASE_COUNTS = """SELECT region, charge_year, charge_month, count(*) AS case_count
FROM case_current GROUP BY ALL
ORDER BY region ASC NULLS FIRST, charge_year ASC NULLS FIRST, charge_month ASC NULLS FIRST"""

NULL_SAFE_UPSERTED_CASES = f"""WITH {merged_cte(2, '2025-03-01 02:00:00', null_safe=True)}
SELECT {CURRENT_COLS} FROM merged"""

RAW_TEXT = ("case_id, region, offence_type, age_group, gender, ethnicity, charge_date, resolution_date, "
            "outcome, source_modified_ts")


def landed_rows(batch: int) -> str:
    """A delivery's rows of the listed folders as read back from CSV: '' is NULL."""
    cols = ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_TEXT.split(", "))
    return (f"(SELECT {cols}, batch_id, folder, file_name, line_no FROM case_feed "
            f"WHERE batch_id = {batch} AND folder IN (SELECT region FROM region_manifest))")


LANDED_FILE_ROWS = f"""SELECT {RAW_TEXT} FROM {landed_rows(1)}"""

LOADED_FROM_LANDED_FILES = f"""WITH {merged_cte(2, '2025-03-01 02:00:00', feed=landed_rows(2))}
SELECT {CURRENT_COLS} FROM merged"""


def batch_run_sql(batch: str) -> str:
    """02:00 UTC on the first day of the month after the delivery's month (delivery 1 is January 2025)."""
    return f"timezone('UTC', TIMESTAMP '2025-01-01 02:00:00' + to_months({batch}))"


def replayed_cte(last_batch: int) -> str:
    """The current-state table after deliveries 1..``last_batch`` merged in order.

    Closed form of the ordered merges: a case ends with the content of the
    earliest candidate (stored row first, then deliveries in order) holding the
    greatest non-NULL version, or of its first candidate when none has one;
    ethnicity and creation time stay those of the first candidate. Every
    delivery's NULL-key row is inserted.
    """
    upd = ("region, offence_type, age_group, gender, charge_date, resolution_date, outcome, "
           "source_modified_ts, charge_year, charge_month")
    return f"""{LATEST_CTE},
cand AS (
  SELECT 0 AS b, {CURRENT_COLS} FROM case_current WHERE case_id IS NOT NULL
  UNION ALL
  SELECT batch_id AS b, {CLEAN_COLS}, {batch_run_sql('batch_id')} AS created_ts, {batch_run_sql('batch_id')} AS modified_ts
  FROM latest WHERE case_id IS NOT NULL AND batch_id <= {last_batch}),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY b) AS rn FROM cand) WHERE rn = 1),
winners AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY source_modified_ts IS NULL, source_modified_ts DESC, b) AS rn
  FROM cand) WHERE rn = 1),
replayed AS (
  SELECT w.case_id, {", ".join("w." + c for c in upd.split(", ")[:4])}, f.ethnicity,
         {", ".join("w." + c for c in upd.split(", ")[4:])}, f.created_ts,
         CASE WHEN w.b = f.b THEN f.modified_ts ELSE w.modified_ts END AS modified_ts
  FROM winners w JOIN firsts f ON w.case_id = f.case_id
  UNION ALL
  SELECT case_id, region, offence_type, age_group, gender, ethnicity, charge_date, resolution_date, outcome,
         source_modified_ts, charge_year, charge_month, created_ts, modified_ts
  FROM case_current WHERE case_id IS NULL
  UNION ALL
  SELECT case_id, region, offence_type, age_group, gender, ethnicity, charge_date, resolution_date, outcome,
         source_modified_ts, charge_year, charge_month, {batch_run_sql('batch_id')}, {batch_run_sql('batch_id')}
  FROM latest WHERE case_id IS NULL AND batch_id <= {last_batch})"""


REPLAYED_CURRENT_CASES = f"""WITH {replayed_cte(24)}
SELECT case_id, region, offence_type, age_group, gender, ethnicity, charge_date, resolution_date, outcome,
       source_modified_ts, charge_year, charge_month, created_ts, modified_ts FROM replayed"""

REPLAYED_REGION_MONTH_COUNTS = f"""WITH {replayed_cte(24)}
SELECT region, charge_year, charge_month, count(*) AS case_count FROM replayed GROUP BY ALL"""

STREAM_LATEST_ROWS = f"""WITH {CLEAN_CTE}
SELECT batch_id, {CLEAN_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY source_modified_ts DESC NULLS LAST, batch_id DESC,
         {TIE_ORDER.split(", ", 1)[1]}) AS rn FROM clean)
WHERE rn = 1"""

MERGE_PARTITION_FOOTPRINT = f"""WITH {LATEST_CTE},
s AS (SELECT * FROM latest WHERE batch_id = 2),
d AS (
  SELECT s.charge_year, s.charge_month, t.charge_year AS old_year, t.charge_month AS old_month,
         CASE WHEN t.present IS NULL THEN 'insert'
              WHEN s.source_modified_ts IS NOT NULL AND (t.source_modified_ts IS NULL
                   OR s.source_modified_ts > t.source_modified_ts) THEN 'update' END AS decision
  FROM s LEFT JOIN (SELECT *, true AS present FROM case_current) t ON s.case_id = t.case_id),
e AS (
  SELECT charge_year, charge_month, CAST(decision = 'insert' AS BIGINT) AS inserted,
         CAST(decision = 'update' AS BIGINT) AS updated, CAST(0 AS BIGINT) AS moved_out
  FROM d WHERE decision IS NOT NULL
  UNION ALL
  SELECT old_year, old_month, 0, 0, 1 FROM d
  WHERE decision = 'update' AND NOT (charge_year IS NOT DISTINCT FROM old_year
                                     AND charge_month IS NOT DISTINCT FROM old_month))
SELECT charge_year, charge_month, sum(inserted) AS inserted, sum(updated) AS updated, sum(moved_out) AS moved_out
FROM e GROUP BY ALL"""
