"""Reference SQL (DuckDB dialect) for the data-quality report jobs.

Each statement builds on the same curation chain as :mod:`curata.jobs.core_sql`
and restates a job of :mod:`curata.jobs.reports` in plain SQL, for the tests
to compare against.
"""

from __future__ import annotations

from curata.jobs.core_sql import _CHAIN, _TOKENS, _WS, TYPED_VISITS, code, strip, tok

LATE_ARRIVAL_REPORT_SQL = f"WITH {TYPED_VISITS.strip()}," + """
l AS (SELECT source_file, visit_date,
             floor((epoch_us(extracted_at) - epoch_us(visit_date)) / 86400000000.0) AS lag FROM typed_visits)
SELECT source_file, count(*) AS rows, count(visit_date) AS dated_rows, count(*) FILTER (WHERE lag > 180) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY source_file"""

FEED_FILE_QUALITY_SQL = _CHAIN + f""",
t AS (
  SELECT tv.*, {tok('r.visit_date')} AS date_text
  FROM (SELECT *, row_number() OVER () AS rid FROM typed_visits) tv
  JOIN (SELECT visit_date, row_number() OVER () AS rid FROM visit_records) r USING (rid)),
ids AS (SELECT source_file, visit_id, count(*) AS n FROM t WHERE visit_id IS NOT NULL GROUP BY 1, 2),
rep AS (SELECT source_file, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated_ids FROM ids GROUP BY 1)
SELECT t.source_file, count(*) AS rows,
       count(*) FILTER (WHERE visit_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR visit_date IS NULL) AS null_required,
       count(*) FILTER (WHERE date_text IS NOT NULL AND visit_date IS NULL) AS bad_dates,
       CAST(coalesce(any_value(rep.repeated_ids), 0) AS BIGINT) AS repeated_ids,
       count(*) FILTER (WHERE icd_code IS NOT NULL AND {code('icd_code')} NOT IN (SELECT c FROM ref_codes)) AS unknown_codes,
       count(*) FILTER (WHERE icd_code IS NULL) AS null_codes
FROM t LEFT JOIN rep USING (source_file) GROUP BY t.source_file"""

PATIENT_DUPLICATE_CONFLICTS_SQL = _CHAIN + """
SELECT patient_id, count(*) AS copies,
       count(DISTINCT (first_name, last_name, date_of_birth, gender)) AS versions,
       count(DISTINCT (first_name, last_name, date_of_birth, gender)) > 1 AS conflicting
FROM p1 WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) >= 2"""

ICD_REFERENCE_CONFLICTS_SQL = f"""
WITH d AS (SELECT {code(tok('diagnosis_code'))} AS icd_code, description FROM icd_codes)
SELECT icd_code, count(*) AS rows, count(DISTINCT description) AS descriptions, count(DISTINCT description) > 1 AS conflicting
FROM d WHERE icd_code IS NOT NULL AND icd_code <> '' GROUP BY icd_code HAVING count(*) >= 2"""

REFERENTIAL_INTEGRITY_REPORT_SQL = _CHAIN + f""",
dim_icd AS (SELECT {code(tok('diagnosis_code'))} AS icd_code FROM icd_codes),
checks AS (
  SELECT 'visit_without_patient' AS check_name, count(*) AS violations FROM fact_visit WHERE patient_id_hash IS NULL
  UNION ALL SELECT 'visit_unknown_code', count(*) FROM fact_visit WHERE NOT icd_valid_flag
  UNION ALL SELECT 'visit_unknown_provider', count(*) FROM fact_visit
            WHERE provider_id NOT IN (SELECT provider_id FROM kept_visits)
  UNION ALL SELECT 'lab_without_visit', count(*) FROM fact_lab WHERE visit_id NOT IN (SELECT visit_id FROM fact_visit)
  UNION ALL SELECT 'lab_without_patient', count(*) FROM fact_lab WHERE patient_id_hash IS NULL
  UNION ALL SELECT 'icd_repeated_code', count(*) FROM dim_icd
            WHERE icd_code IN (SELECT icd_code FROM dim_icd WHERE icd_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
SELECT check_name, violations FROM checks"""

BILLING_OUTLIERS_SQL = _CHAIN + """,
b AS (SELECT * FROM fact_visit WHERE icd_code IS NOT NULL AND billable_amount IS NOT NULL),
s AS (SELECT icd_code, avg(billable_amount) AS m, stddev_samp(billable_amount) AS sd FROM b
      GROUP BY icd_code HAVING count(*) >= 30)
SELECT b.visit_id, b.icd_code, b.billable_amount, (b.billable_amount - s.m) / s.sd AS z_score
FROM b JOIN s USING (icd_code) WHERE s.sd > 0 AND b.billable_amount > s.m + 3 * s.sd"""

SMALL_CELL_GROUPS_SQL = _CHAIN + """
SELECT CAST(year(date_of_birth) AS INTEGER) AS birth_year, gender, count(*) AS patients
FROM tagged_patients WHERE quarantine_rule IS NULL GROUP BY 1, 2 HAVING count(*) < 5"""

LAB_RESEND_DEDUP_SQL = """
SELECT accession_no, any_value(visit_id) AS visit_id, any_value(test_name) AS test_name,
       any_value(test_value) AS test_value, any_value(source_file) AS source_file, any_value(extracted_at) AS extracted_at
FROM lab_results GROUP BY accession_no"""


def _profile(table: str, cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows, "
            f"count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS token_rows, "
            f"count(*) FILTER (WHERE {c} NOT IN ({_TOKENS}) AND regexp_matches({c}, '^{_WS}|{_WS}$')) AS padded_rows, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


NULL_TOKEN_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile("patient_records", ("patient_id", "first_name", "last_name", "date_of_birth", "gender", "source_file")),
        _profile(
            "visit_records",
            (
                "visit_id", "patient_id", "provider_id", "visit_date", "location", "reason_for_visit", "icd_code",
                "visit_status", "billable_amount", "currency", "follow_up_date", "source_file",
            ),
        ),
        _profile("lab_results", ("visit_id", "test_name", "test_value", "source_file")),
        _profile("icd_codes", ("diagnosis_code", "description")),
        _profile("patient_amendments", ("patient_id", "first_name", "last_name", "date_of_birth", "gender", "change_type")),
    ]
)

QUARANTINE_TREND_SQL = _CHAIN + """,
t AS (
  SELECT 'patients' AS entity, extracted_at, quarantine_rule,
         CASE WHEN quarantine_rule IS NOT NULL THEN 'ERROR' END AS severity FROM tagged_patients
  UNION ALL SELECT 'visits', extracted_at, quarantine_rule, severity FROM tagged_visits
  UNION ALL SELECT 'labs', extracted_at, quarantine_rule,
         CASE WHEN quarantine_rule IS NOT NULL THEN 'ERROR' END FROM tagged_labs),
m AS (SELECT entity, CAST(date_trunc('month', CAST(extracted_at AS DATE)) AS DATE) AS feed_month, quarantine_rule, severity FROM t),
tot AS (SELECT entity, feed_month, count(*) AS month_rows FROM m GROUP BY 1, 2)
SELECT m.entity, m.feed_month, quarantine_rule, severity, count(*) AS failed_rows, any_value(tot.month_rows) AS month_rows,
       count(*) / any_value(tot.month_rows) AS failed_share
FROM m JOIN tot USING (entity, feed_month) WHERE quarantine_rule IS NOT NULL
GROUP BY m.entity, m.feed_month, quarantine_rule, severity"""

PROVIDER_CODE_VALIDITY_SQL = _CHAIN + """
SELECT provider_id, count(*) AS visits, count(*) FILTER (WHERE NOT icd_valid_flag) AS invalid_code_visits,
       count(*) FILTER (WHERE NOT icd_valid_flag) / count(*) AS invalid_share
FROM fact_visit GROUP BY provider_id"""
