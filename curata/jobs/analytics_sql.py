"""Reference SQL (DuckDB dialect) for the analytics jobs.

Each statement builds on the same curation chain as :mod:`curata.jobs.core_sql`
and states the job's result with plain SQL (self-joins and windows where the
job uses a cheaper plan), for the tests to compare against.
"""

from __future__ import annotations

from curata.jobs.core_sql import _CHAIN, strip

_SITE = f"lower({strip('location')})"
_NUM = f"(CASE WHEN regexp_full_match({strip('test_value')}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({strip('test_value')} AS DOUBLE) END)"
_STATUS = f"lower({strip('visit_status')})"

VISIT_GAP_DAYS_SQL = _CHAIN + """,
pv AS (SELECT * FROM fact_visit WHERE patient_id_hash IS NOT NULL)
SELECT visit_id, patient_id_hash,
       lag(visit_id) OVER w AS prev_visit_id,
       CAST(date_diff('day', CAST(lag(visit_date) OVER w AS DATE), CAST(visit_date AS DATE)) AS INTEGER) AS gap_days
FROM pv WINDOW w AS (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id)"""

VISIT_EPISODES_SQL = _CHAIN + """,
pv AS (SELECT * FROM fact_visit WHERE patient_id_hash IS NOT NULL),
g AS (
  SELECT *, date_diff('day', CAST(lag(visit_date) OVER w AS DATE), CAST(visit_date AS DATE)) AS gap
  FROM pv WINDOW w AS (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id)),
e AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id ROWS UNBOUNDED PRECEDING) AS episode_no
  FROM g)
SELECT visit_id, patient_id_hash, CAST(episode_no AS INTEGER) AS episode_no,
       CAST(min(visit_date) OVER (PARTITION BY patient_id_hash, episode_no) AS DATE) AS episode_start
FROM e"""

REVISIT_WITHIN_30D_SQL = _CHAIN + f""",
cv AS (SELECT * FROM fact_visit WHERE patient_id_hash IS NOT NULL AND {_STATUS} = 'completed'),
n AS (
  SELECT visit_id, patient_id_hash, lead(visit_id) OVER w AS next_visit_id,
         CAST(date_diff('day', CAST(visit_date AS DATE), CAST(lead(visit_date) OVER w AS DATE)) AS INTEGER) AS days_to_next
  FROM cv WINDOW w AS (PARTITION BY patient_id_hash ORDER BY visit_date, visit_id))
SELECT * FROM n WHERE days_to_next BETWEEN 0 AND 30"""

FOLLOW_UP_KEPT_SQL = _CHAIN + """,
pv AS (SELECT * FROM fact_visit WHERE patient_id_hash IS NOT NULL),
asks AS (SELECT visit_id, patient_id_hash, follow_up_date FROM pv WHERE follow_up_date IS NOT NULL),
m AS (
  SELECT a.visit_id, arg_min(b.visit_id, (b.visit_date, b.visit_id)) AS matched_visit_id
  FROM asks a JOIN pv b ON a.patient_id_hash = b.patient_id_hash AND a.visit_id <> b.visit_id
   AND abs(date_diff('day', CAST(a.follow_up_date AS DATE), CAST(b.visit_date AS DATE))) <= 7
  GROUP BY a.visit_id)
SELECT a.visit_id, a.patient_id_hash, a.follow_up_date, m.matched_visit_id, m.matched_visit_id IS NOT NULL AS kept
FROM asks a LEFT JOIN m ON a.visit_id = m.visit_id"""

PROVIDER_MONTHLY_VISITS_SQL = _CHAIN + f"""
SELECT provider_id, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
       count(*) FILTER (WHERE {_STATUS} = 'completed') AS completed,
       count(*) FILTER (WHERE {_STATUS} IN ('cancelled', 'no show')) AS missed
FROM fact_visit GROUP BY 1, 2"""

DAILY_SITE_VISITS_SQL = _CHAIN + f""",
d AS (SELECT {_SITE} AS site, CAST(visit_date AS DATE) AS day, count(*) AS visits FROM fact_visit GROUP BY 1, 2)
SELECT a.site, a.day, a.visits,
       (SELECT sum(b.visits) FROM d b WHERE b.site IS NOT DISTINCT FROM a.site
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS visits_7d
FROM d a"""

TOP_DIAGNOSES_PER_SITE_SQL = _CHAIN + f""",
c AS (SELECT {_SITE} AS site, icd_code, count(*) AS visits FROM fact_visit
      WHERE {_SITE} IS NOT NULL AND icd_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY visits DESC, icd_code) AS rank FROM c)
SELECT site, CAST(rank AS INTEGER) AS rank, icd_code, visits FROM r WHERE rank <= 10"""

LAB_TEST_STATS_SQL = _CHAIN + f""",
x AS (SELECT test_name, {_NUM} AS v FROM fact_lab)
SELECT test_name, count(*) AS results, count(v) AS numeric_results, avg(v) AS mean_value,
       stddev_samp(v) AS stddev_value, min(v) AS min_value, max(v) AS max_value
FROM x GROUP BY test_name"""

LAB_RESULTS_WIDE_SQL = _CHAIN + """
SELECT visit_id, any_value(patient_id_hash) AS patient_id_hash,
       max(test_value) FILTER (WHERE test_name = 'CBC') AS cbc,
       max(test_value) FILTER (WHERE test_name = 'HBA1C') AS hba1c,
       max(test_value) FILTER (WHERE test_name = 'LDL') AS ldl,
       max(test_value) FILTER (WHERE test_name = 'TSH') AS tsh,
       max(test_value) FILTER (WHERE test_name = 'GLUCOSE') AS glucose
FROM fact_lab WHERE test_name IN ('CBC', 'HBA1C', 'LDL', 'TSH', 'GLUCOSE') GROUP BY visit_id"""

BILLING_SUMMARY_SQL = _CHAIN + f"""
SELECT CAST(year(visit_date) AS INTEGER) AS visit_year, upper({strip('currency')}) AS currency, count(*) AS visits,
       count(billable_amount) AS billed, sum(billable_amount) AS total_amount,
       count(*) FILTER (WHERE billable_amount < 0) AS refunds
FROM fact_visit GROUP BY 1, 2"""

PATIENT_VISIT_SUMMARY_SQL = _CHAIN + """,
l AS (SELECT patient_id_hash, count(*) AS labs FROM fact_lab WHERE patient_id_hash IS NOT NULL GROUP BY 1),
v AS (
  SELECT patient_id_hash, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
         count(DISTINCT provider_id) AS providers, count(DISTINCT icd_code) AS codes
  FROM fact_visit WHERE patient_id_hash IS NOT NULL GROUP BY 1)
SELECT v.*, coalesce(l.labs, 0) AS labs FROM v LEFT JOIN l USING (patient_id_hash)"""

AGE_BAND_DIAGNOSES_SQL = _CHAIN + """,
dp AS (SELECT sha256(patient_id) AS h, CAST(date_of_birth AS DATE) AS dob, gender
       FROM tagged_patients WHERE quarantine_rule IS NULL),
j AS (
  SELECT CAST(f.visit_date AS DATE) AS d, dp.dob, dp.gender, f.icd_code
  FROM fact_visit f JOIN dp ON f.patient_id_hash = dp.h),
a AS (
  SELECT year(d) - year(dob) - CASE WHEN month(d) < month(dob) OR (month(d) = month(dob) AND day(d) < day(dob))
                                    THEN 1 ELSE 0 END AS age, gender, substr(icd_code, 1, 1) AS chapter
  FROM j)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, chapter, count(*) AS visits FROM a GROUP BY 1, 2, 3"""
