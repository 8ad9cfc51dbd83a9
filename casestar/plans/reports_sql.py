"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from __future__ import annotations

from casestar.functions.text import WHITE_SPACE_CLASS
from casestar.plans.silver_sql import CLEAN_CTE, _date, _minute, title_case_sql


def _fold(x: str) -> str:
    return f"regexp_replace(lower({x}), '{WHITE_SPACE_CLASS}|_', '', 'g')"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}, ' ') <> '')"


FEED_QUALITY_REPORT = f"""WITH f AS (
  SELECT *, {_date('charge_date')} AS pc, {_date('resolution_date')} AS pr,
         {_minute('source_modified_ts')} AS pv FROM case_feed)
SELECT batch_id, folder, count(*) AS rows,
  count(*) FILTER (WHERE case_id IS NULL OR trim(case_id, ' ') = '') AS missing_case_id,
  count(*) FILTER (WHERE {_present('charge_date')} AND pc IS NULL) AS bad_charge_date,
  count(*) FILTER (WHERE {_present('resolution_date')} AND pr IS NULL) AS bad_resolution_date,
  count(*) FILTER (WHERE NOT {_present('source_modified_ts')}) AS missing_version,
  count(*) FILTER (WHERE {_present('source_modified_ts')} AND pv IS NULL) AS bad_version,
  count(*) FILTER (WHERE pr < pc) AS resolution_before_charge,
  count(*) - count(DISTINCT row(file_name, line_no)) AS repeated_lines
FROM f GROUP BY batch_id, folder"""

REGION_FOLDER_MISMATCH = f"""SELECT folder, {_fold('region')} AS region_folded, count(*) AS rows
FROM case_feed
WHERE region IS NOT NULL AND {_fold('region')} <> '' AND {_fold('region')} <> {_fold('folder')}
GROUP BY ALL"""

REGION_SPELLING_VARIANTS = f"""WITH r AS (
  SELECT {title_case_sql("trim(region, ' ')")} AS region FROM case_feed),
c AS (SELECT region, {_fold('region')} AS folded, count(*) AS rows FROM r
      WHERE region IS NOT NULL AND region <> '' GROUP BY ALL)
SELECT folded, region, rows FROM c
WHERE folded IN (SELECT folded FROM c GROUP BY folded HAVING count(*) >= 2)"""

CASE_REVISION_HISTORY = f"""WITH {CLEAN_CTE}
SELECT case_id, count(*) AS rows, count(DISTINCT source_modified_ts) AS versions,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       min(source_modified_ts) AS first_version, max(source_modified_ts) AS last_version
FROM clean WHERE case_id IS NOT NULL GROUP BY case_id"""

LATE_ARRIVING_ROWS = f"""WITH {CLEAN_CTE},
r AS (SELECT * FROM clean WHERE case_id IS NOT NULL AND source_modified_ts IS NOT NULL),
pb AS (SELECT case_id, batch_id, max(source_modified_ts) AS mv FROM r GROUP BY ALL),
prior AS (SELECT a.case_id, a.batch_id, max(b.mv) AS prior_max_version
          FROM pb a JOIN pb b ON a.case_id = b.case_id AND b.batch_id < a.batch_id GROUP BY ALL)
SELECT r.batch_id, r.file_name, r.line_no, r.case_id, r.source_modified_ts AS version, p.prior_max_version
FROM r JOIN prior p ON r.case_id = p.case_id AND r.batch_id = p.batch_id
WHERE r.source_modified_ts < p.prior_max_version"""

NEW_CASES_PER_BATCH = """WITH r AS (SELECT trim(case_id, ' ') AS case_id, batch_id, folder FROM case_feed WHERE case_id IS NOT NULL),
fb AS (SELECT case_id, min(batch_id) AS b FROM r GROUP BY case_id),
ff AS (SELECT r.case_id, fb.b, min(r.folder) AS f FROM r JOIN fb ON r.case_id = fb.case_id AND r.batch_id = fb.b
       GROUP BY r.case_id, fb.b)
SELECT b AS batch_id, f AS folder, count(*) AS new_cases FROM ff GROUP BY ALL"""

STAR_CASE_COUNTS = """SELECT r.region, o.offence_type, f.charge_year, count(*) AS case_count
FROM case_fact_prior f
LEFT JOIN region_members r ON f.region_key = r.region_key
LEFT JOIN offence_members o ON f.offence_key = o.offence_key
GROUP BY ALL"""

OUTCOME_SHARE_BY_REGION = """WITH c AS (
  SELECT r.region, o.outcome, count(*) AS case_count
  FROM case_fact_prior f
  LEFT JOIN region_members r ON f.region_key = r.region_key
  LEFT JOIN outcome_members o ON f.outcome_key = o.outcome_key
  GROUP BY ALL)
SELECT region, outcome, case_count, case_count / sum(case_count) OVER (PARTITION BY region) AS share FROM c"""

DEMOGRAPHIC_CASE_COUNTS = """SELECT d.age_group, d.gender, d.ethnicity, count(*) AS case_count
FROM case_fact_prior f LEFT JOIN demographic_members d ON f.demographic_key = d.demographic_key
GROUP BY ALL"""

MONTHLY_CHARGED_AND_RESOLVED = """SELECT month_key, sum(c) AS charged, sum(r) AS resolved FROM (
  SELECT CAST(charge_date_key // 100 AS INTEGER) AS month_key, 1 AS c, 0 AS r FROM case_fact_prior
  WHERE charge_date_key IS NOT NULL
  UNION ALL
  SELECT CAST(resolution_date_key // 100 AS INTEGER), 0, 1 FROM case_fact_prior WHERE resolution_date_key IS NOT NULL)
GROUP BY month_key"""

OPEN_BACKLOG_BY_MONTH_END = """WITH b AS (
  SELECT min(charge_date) AS lo, greatest(max(charge_date), max(resolution_date)) AS hi FROM case_current),
m AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE),
                                         INTERVAL 1 MONTH)) AS DATE) AS m
      FROM b WHERE lo IS NOT NULL),
e AS (SELECT m, last_day(m) AS e FROM m)
SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month_key, e AS month_end,
       (SELECT count(*) FROM case_current c WHERE c.charge_date <= e.e
          AND (c.resolution_date IS NULL OR c.resolution_date > e.e)) AS open_cases
FROM e"""

RESOLUTION_DAYS_BY_OFFENCE = """SELECT offence_type, count(*) AS resolved_cases,
       avg(resolution_date - charge_date) AS mean_days,
       CAST(min(resolution_date - charge_date) AS INTEGER) AS min_days,
       CAST(max(resolution_date - charge_date) AS INTEGER) AS max_days
FROM case_current WHERE charge_date IS NOT NULL AND resolution_date IS NOT NULL GROUP BY offence_type"""

DANGLING_FACT_KEYS = """WITH b AS (
  SELECT min(charge_date) AS lo, greatest(max(charge_date), max(resolution_date)) AS hi FROM case_current),
k AS (
  SELECT case_id, 'demographic_key' AS key_name, demographic_key AS key_value FROM case_fact_prior
  UNION ALL SELECT case_id, 'offence_key', offence_key FROM case_fact_prior
  UNION ALL SELECT case_id, 'outcome_key', outcome_key FROM case_fact_prior
  UNION ALL SELECT case_id, 'region_key', region_key FROM case_fact_prior
  UNION ALL SELECT case_id, 'charge_date_key', charge_date_key FROM case_fact_prior
  UNION ALL SELECT case_id, 'resolution_date_key', resolution_date_key FROM case_fact_prior),
v AS (
  SELECT 'demographic_key' AS key_name, demographic_key AS key_value FROM demographic_members
  UNION ALL SELECT 'offence_key', offence_key FROM offence_members
  UNION ALL SELECT 'outcome_key', outcome_key FROM outcome_members
  UNION ALL SELECT 'region_key', region_key FROM region_members)
SELECT case_id, key_name, CAST(key_value AS BIGINT) AS key_value FROM k
WHERE key_value IS NOT NULL AND (
  (key_name IN ('charge_date_key', 'resolution_date_key') AND NOT coalesce(
     CAST(try_strptime(CAST(key_value AS VARCHAR), '%Y%m%d') AS DATE) BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b)
     AND length(CAST(key_value AS VARCHAR)) = 8, false))
  OR (key_name NOT IN ('charge_date_key', 'resolution_date_key')
      AND NOT EXISTS (SELECT 1 FROM v WHERE v.key_name = k.key_name AND v.key_value = k.key_value)))"""

FACT_CURRENT_RECONCILIATION = """WITH c AS (SELECT case_id, source_modified_ts AS v, true AS p FROM case_current WHERE case_id IS NOT NULL),
f AS (SELECT case_id, source_modified_ts AS v, true AS p FROM case_fact_prior WHERE case_id IS NOT NULL),
j AS (SELECT coalesce(c.case_id, f.case_id) AS case_id, c.p AS cp, f.p AS fp, c.v AS current_version,
             f.v AS fact_version FROM c FULL OUTER JOIN f ON c.case_id = f.case_id)
SELECT case_id,
  CASE WHEN fp IS NULL THEN 'missing_in_fact' WHEN cp IS NULL THEN 'missing_in_current'
       WHEN fact_version IS NULL OR (current_version IS NOT NULL AND fact_version < current_version) THEN 'fact_older'
       ELSE 'fact_newer' END AS status,
  current_version, fact_version
FROM j WHERE fp IS NULL OR cp IS NULL OR current_version IS DISTINCT FROM fact_version"""


def _audit(name: str, table: str, key: str, values: str) -> str:
    return f"""SELECT '{name}' AS dimension, count(*) AS members, min({key}) AS min_key, max({key}) AS max_key,
  greatest(coalesce(max({key}), 0) - count(DISTINCT {key}) FILTER (WHERE {key} >= 1), 0) AS missing_keys,
  count(*) - count(DISTINCT {key}) AS duplicate_keys,
  count(*) - count(DISTINCT row({values})) AS duplicate_members
FROM {table}"""


DIMENSION_KEY_AUDIT = "\nUNION ALL\n".join([
    _audit("offence", "offence_members", "offence_key", "offence_type"),
    _audit("outcome", "outcome_members", "outcome_key", "outcome"),
    _audit("region", "region_members", "region_key", "region"),
    _audit("demographic", "demographic_members", "demographic_key", "age_group, gender, ethnicity"),
])


def _variant(x: str) -> str:
    return f"regexp_replace(lower({x}), '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


CASE_VARIANT_MEMBERS = f"""WITH m AS (
  SELECT 'offence' AS dimension, offence_key AS member_key, offence_type AS member, {_variant('offence_type')} AS folded FROM offence_members
  UNION ALL SELECT 'outcome', outcome_key, outcome, {_variant('outcome')} FROM outcome_members
  UNION ALL SELECT 'region', region_key, region, {_variant('region')} FROM region_members)
SELECT * FROM m WHERE (dimension, folded) IN (SELECT (dimension, folded) FROM m GROUP BY ALL HAVING count(*) >= 2)"""

LATEST_EVENT_PER_USER = """SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id ASC NULLS LAST,
         event_type ASC NULLS LAST, value ASC NULLS LAST, props ASC NULLS LAST) AS rn FROM events)
WHERE rn = 1"""

FOLDER_QUALITY_COUNTS = f"""WITH f AS (
  SELECT *, {_date('charge_date')} AS pc, {_date('resolution_date')} AS pr,
         {_minute('source_modified_ts')} AS pv FROM case_feed)
SELECT folder, count(*) AS rows,
  count(*) FILTER (WHERE case_id IS NULL OR trim(case_id, ' ') = '') AS missing_case_id,
  count(*) FILTER (WHERE {_present('charge_date')} AND pc IS NULL) AS bad_charge_date,
  count(*) FILTER (WHERE {_present('resolution_date')} AND pr IS NULL) AS bad_resolution_date,
  count(*) FILTER (WHERE NOT {_present('source_modified_ts')}) AS missing_version,
  count(*) FILTER (WHERE {_present('source_modified_ts')} AND pv IS NULL) AS bad_version,
  count(*) FILTER (WHERE pr < pc) AS resolution_before_charge,
  count(*) - count(DISTINCT row(file_name, line_no)) AS repeated_lines
FROM f GROUP BY folder"""

FILTERED_STAR_REPORT = """
WITH span AS (
    SELECT min(charge_date) AS lo, greatest(max(charge_date), coalesce(max(resolution_date), max(charge_date))) AS hi FROM case_current
), days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT r.region, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter, count(*) AS case_count
FROM case_fact_prior f
LEFT JOIN region_members r USING (region_key)
LEFT JOIN outcome_members o USING (outcome_key)
LEFT JOIN demographic_members m USING (demographic_key)
LEFT JOIN days ON f.charge_date_key = CAST(strftime(d, '%Y%m%d') AS INT)
WHERE m.age_group IN ('Under 18', '18-24') AND o.outcome IN ('Convicted', 'Guilty Plea')
GROUP BY ALL
"""

RESOLUTION_PROGRESS = """
WITH cases AS (
    SELECT CAST(year(charge_date) AS INT) AS charge_year, CAST(month(charge_date) AS INT) AS charge_month,
           greatest(date_diff('month', charge_date, resolution_date), 0) AS k, resolution_date IS NOT NULL AS resolved
    FROM case_current WHERE charge_date IS NOT NULL
), steps AS (
    SELECT DISTINCT charge_year, charge_month, CASE WHEN resolved THEN k ELSE 0 END AS k FROM cases
    UNION SELECT charge_year, charge_month, 0 FROM cases
)
SELECT s.charge_year, s.charge_month, CAST(s.k AS INT) AS months_since_charge, count(*) AS charged_cases,
       count(*) FILTER (resolved AND c.k <= s.k) AS resolved_cases,
       count(*) FILTER (resolved AND c.k <= s.k) / count(*) AS resolved_share
FROM steps s JOIN cases c USING (charge_year, charge_month)
GROUP BY s.charge_year, s.charge_month, s.k
"""
