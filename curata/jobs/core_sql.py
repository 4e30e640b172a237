"""Reference SQL (DuckDB dialect) for the core curation jobs.

These statements restate what the jobs in :mod:`curata.jobs.core` return,
written independently as plain window-function SQL over the raw tables
(registered as views under their own names).  The tests run both and compare
the results; they are a specification, not an execution path.
"""

from __future__ import annotations

from curata.functions.text import MISSING_TOKENS

AS_OF = "TIMESTAMP '2026-01-05 00:00:00'"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    pieces = f"regexp_extract_all({x}, '[{_CASED}]*[^{_CASED}]|[{_CASED}]+')"
    first = "(CASE WHEN p[1] = 'ß' THEN 'Ss' ELSE upper(p[1]) END)"
    return f"array_to_string(list_transform({pieces}, lambda p: {first} || lower(p[2:])), '')"


def parse_ts(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"AND (length({s}) = 10 OR substr({s}, 12, 2) < '24') THEN TRY_CAST({s} AS TIMESTAMP) END)"
    )


def decimal(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END)"


def code(x: str) -> str:
    return f"upper({strip(x)})"


TYPED_PATIENTS = f"""
typed_patients AS (
  SELECT {tok('patient_id')} AS patient_id, {tok('first_name')} AS first_name, {tok('last_name')} AS last_name,
         {parse_ts(tok('date_of_birth'))} AS date_of_birth, {tok('gender')} AS gender,
         {tok('source_file')} AS source_file, extracted_at
  FROM patient_records)"""

TYPED_VISITS = f"""
typed_visits AS (
  SELECT {tok('visit_id')} AS visit_id, {tok('patient_id')} AS patient_id, {tok('provider_id')} AS provider_id,
         {parse_ts(tok('visit_date'))} AS visit_date, {tok('location')} AS location,
         {tok('reason_for_visit')} AS reason_for_visit, {tok('icd_code')} AS icd_code,
         {tok('visit_status')} AS visit_status, {decimal(tok('billable_amount'))} AS billable_amount,
         {tok('currency')} AS currency, {parse_ts(tok('follow_up_date'))} AS follow_up_date,
         {tok('source_file')} AS source_file, extracted_at
  FROM visit_records)"""

_CHAIN = f"""
WITH {TYPED_PATIENTS.strip()},
p1 AS (
  SELECT patient_id, {title(strip('first_name'))} AS first_name, {title(strip('last_name'))} AS last_name,
         date_of_birth, gender, source_file, extracted_at
  FROM typed_patients),
p2 AS (
  SELECT *, CASE WHEN patient_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL
                 THEN 'NULL_VIOLATION' END AS r1
  FROM p1),
p3 AS (
  SELECT *, coalesce(r1, CASE WHEN sum(CASE WHEN r1 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id) > 1
                              THEN 'DUPLICATE_RECORD' END) AS r2
  FROM p2),
tagged_patients AS (
  SELECT patient_id, first_name, last_name, date_of_birth, gender, source_file, extracted_at,
         coalesce(r2, CASE WHEN date_of_birth > {AS_OF} THEN 'DOB_IN_FUTURE' END) AS quarantine_rule
  FROM p3),
kept_patients AS (
  SELECT patient_id, date_of_birth, sha256(patient_id) AS patient_id_hash
  FROM tagged_patients WHERE quarantine_rule IS NULL),
{TYPED_VISITS.strip()},
v2 AS (
  SELECT *, CASE WHEN visit_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR visit_date IS NULL
                 THEN 'NULL_VIOLATION' END AS r1
  FROM typed_visits),
v3 AS (
  SELECT *, coalesce(r1, CASE WHEN sum(CASE WHEN r1 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY visit_id) > 1
                              THEN 'DUPLICATE_RECORD' END) AS r2
  FROM v2),
v4 AS (
  SELECT v3.*, kp.date_of_birth AS p_dob, kp.patient_id_hash AS p_hash,
         coalesce(r2, CASE WHEN v3.visit_date < kp.date_of_birth THEN 'VISIT_BEFORE_DOB' END) AS r3
  FROM v3 LEFT JOIN kept_patients kp ON v3.patient_id = kp.patient_id),
ref_codes AS (
  SELECT DISTINCT {code(tok('diagnosis_code'))} AS c FROM icd_codes WHERE {tok('diagnosis_code')} IS NOT NULL),
tagged_visits AS (
  SELECT visit_id, patient_id, provider_id, visit_date, location, reason_for_visit,
         CASE WHEN r3 IS NULL THEN {code('icd_code')} ELSE icd_code END AS icd_code,
         visit_status, billable_amount, currency, follow_up_date, source_file, extracted_at,
         CASE WHEN r3 = 'VISIT_BEFORE_DOB' THEN p_dob END AS date_of_birth,
         r3 IS NULL AS kept,
         CASE WHEN r3 IS NULL AND NOT valid THEN 'INVALID_ICD_CODE' ELSE r3 END AS quarantine_rule,
         CASE WHEN r3 IS NOT NULL THEN 'ERROR' WHEN NOT valid THEN 'WARN' END AS severity,
         r3 IS NULL AND valid AS icd_valid_flag,
         CASE WHEN r3 IS NULL THEN p_hash END AS patient_id_hash
  FROM (SELECT v4.*, EXISTS (SELECT 1 FROM ref_codes WHERE ref_codes.c = {code('v4.icd_code')}) AS valid FROM v4)),
kept_visits AS (SELECT * FROM tagged_visits WHERE kept),
l1 AS (
  SELECT {tok('visit_id')} AS visit_id, upper({tok('test_name')}) AS test_name, {tok('test_value')} AS test_value,
         accession_no, {tok('source_file')} AS source_file, extracted_at
  FROM lab_results),
l2 AS (
  SELECT *, CASE WHEN visit_id IS NULL OR test_name IS NULL OR test_value IS NULL THEN 'NULL_VIOLATION' END AS r1
  FROM l1),
l3 AS (
  SELECT *, coalesce(r1, CASE WHEN sum(CASE WHEN r1 IS NULL THEN 1 ELSE 0 END)
                                   OVER (PARTITION BY visit_id, test_name) > 1
                              THEN 'DUPLICATE_RECORD' END) AS r2
  FROM l2),
tagged_labs AS (
  SELECT l3.visit_id, test_name, test_value, accession_no, l3.source_file, l3.extracted_at,
         coalesce(r2, CASE WHEN kv.visit_id IS NULL THEN 'ORPHAN_VISIT_ID' END) AS quarantine_rule,
         kv.patient_id_hash AS v_hash
  FROM l3 LEFT JOIN (SELECT visit_id, patient_id_hash FROM kept_visits) kv ON l3.visit_id = kv.visit_id),
fact_visit AS (
  SELECT visit_id, provider_id, visit_date, location, reason_for_visit, icd_code, visit_status, billable_amount,
         currency, follow_up_date, source_file, extracted_at, icd_valid_flag, patient_id_hash
  FROM kept_visits),
fact_lab AS (
  SELECT visit_id, test_name, test_value, accession_no, source_file, extracted_at, v_hash AS patient_id_hash
  FROM tagged_labs WHERE quarantine_rule IS NULL)
"""

TYPED_PATIENT_INGEST_SQL = f"WITH {TYPED_PATIENTS.strip()} SELECT * FROM typed_patients"
TYPED_VISIT_INGEST_SQL = f"WITH {TYPED_VISITS.strip()} SELECT * FROM typed_visits"

VALIDATE_PATIENTS_SQL = _CHAIN + """
SELECT patient_id, first_name, last_name, date_of_birth, gender, source_file, extracted_at, quarantine_rule,
       CASE WHEN quarantine_rule IS NOT NULL THEN 'ERROR' END AS severity
FROM tagged_patients"""

VALIDATE_VISITS_SQL = _CHAIN + """
SELECT visit_id, patient_id, provider_id, visit_date, location, reason_for_visit, icd_code, visit_status,
       billable_amount, currency, follow_up_date, source_file, extracted_at, date_of_birth, kept,
       quarantine_rule, severity
FROM tagged_visits"""

VALIDATE_LABS_SQL = _CHAIN + """
SELECT visit_id, test_name, test_value, accession_no, source_file, extracted_at, quarantine_rule,
       CASE WHEN quarantine_rule IS NOT NULL THEN 'ERROR' END AS severity
FROM tagged_labs"""

FACT_VISIT_SQL = _CHAIN + "SELECT * FROM fact_visit"
FACT_LAB_SQL = _CHAIN + "SELECT * FROM fact_lab"

DIM_PATIENT_SQL = _CHAIN + f"""
SELECT sha256(patient_id) AS patient_id_hash,
       CASE WHEN length(first_name) > 0 THEN first_name[1] || '*****' END AS first_name,
       CASE WHEN length(last_name) > 0 THEN last_name[1] || '*****' END AS last_name,
       CAST(date_of_birth AS DATE) AS date_of_birth, gender,
       CAST({AS_OF} AS DATE) AS effective_from, DATE '2262-04-11' AS effective_to, TRUE AS is_current
FROM tagged_patients WHERE quarantine_rule IS NULL"""

DIM_PROVIDER_SQL = _CHAIN + "SELECT DISTINCT provider_id FROM kept_visits"

DIM_ICD_SQL = f"""
SELECT {code(tok('diagnosis_code'))} AS icd_code, description AS icd_description FROM icd_codes"""

PROVIDER_METRICS_SQL = _CHAIN + """
SELECT provider_id, count(visit_id) AS total_visits FROM fact_visit GROUP BY provider_id ORDER BY provider_id"""

DIAGNOSIS_METRICS_SQL = _CHAIN + """
SELECT icd_code, count(*) AS diagnosis_count FROM fact_visit GROUP BY icd_code ORDER BY icd_code NULLS FIRST"""

VALIDATION_SUMMARY_SQL = _CHAIN + """,
checks(check_order, entity, rule, severity) AS (VALUES
  (1, 'patients', 'NULL_VIOLATION', 'ERROR'), (2, 'patients', 'DUPLICATE_RECORD', 'ERROR'),
  (3, 'patients', 'DOB_IN_FUTURE', 'ERROR'), (4, 'visits', 'NULL_VIOLATION', 'ERROR'),
  (5, 'visits', 'DUPLICATE_RECORD', 'ERROR'), (6, 'visits', 'VISIT_BEFORE_DOB', 'ERROR'),
  (7, 'labs', 'NULL_VIOLATION', 'ERROR'), (8, 'labs', 'DUPLICATE_RECORD', 'ERROR'),
  (9, 'labs', 'ORPHAN_VISIT_ID', 'ERROR'), (10, 'visits', 'INVALID_ICD_CODE', 'WARN')),
fails AS (
  SELECT 'patients' AS entity, quarantine_rule AS rule FROM tagged_patients WHERE quarantine_rule IS NOT NULL
  UNION ALL SELECT 'visits', quarantine_rule FROM tagged_visits WHERE quarantine_rule IS NOT NULL
  UNION ALL SELECT 'labs', quarantine_rule FROM tagged_labs WHERE quarantine_rule IS NOT NULL)
SELECT CAST(check_order AS INTEGER) AS check_order, c.entity, c.rule, c.severity,
       (SELECT count(*) FROM fails f WHERE f.entity = c.entity AND f.rule = c.rule) AS failed_rows
FROM checks c ORDER BY check_order"""

ICD_VALID_FLAG_SQL = _CHAIN + "SELECT visit_id, icd_code, icd_valid_flag FROM fact_visit"
PSEUDONYM_SWAP_SQL = _CHAIN + "SELECT visit_id, patient_id_hash FROM fact_visit"
PSEUDONYM_PROPAGATE_SQL = _CHAIN + "SELECT visit_id, test_name, patient_id_hash FROM fact_lab"
ICD_CODE_WARNING_SQL = _CHAIN + """
SELECT visit_id, icd_code, quarantine_rule, severity FROM tagged_visits WHERE quarantine_rule = 'INVALID_ICD_CODE'"""
VISIT_BEFORE_BIRTH_CHECK_SQL = _CHAIN + """
SELECT visit_id, patient_id, visit_date, date_of_birth FROM tagged_visits WHERE quarantine_rule = 'VISIT_BEFORE_DOB'"""
FUTURE_DOB_CHECK_SQL = _CHAIN + """
SELECT patient_id, date_of_birth FROM tagged_patients WHERE quarantine_rule = 'DOB_IN_FUTURE'"""
ORPHAN_LAB_CHECK_SQL = _CHAIN + """
SELECT visit_id, test_name, accession_no FROM tagged_labs WHERE quarantine_rule = 'ORPHAN_VISIT_ID'"""
QUARANTINE_UNION_SQL = _CHAIN + """
SELECT visit_id, patient_id, provider_id, visit_date, location, reason_for_visit, icd_code, visit_status,
       billable_amount, currency, follow_up_date, source_file, extracted_at, date_of_birth, quarantine_rule, severity
FROM tagged_visits WHERE quarantine_rule IS NOT NULL"""
SCD2_STAMP_SQL = _CHAIN + f"""
SELECT sha256(patient_id) AS patient_id_hash, CAST({AS_OF} AS DATE) AS effective_from,
       DATE '2262-04-11' AS effective_to, TRUE AS is_current
FROM tagged_patients WHERE quarantine_rule IS NULL"""
DOB_LOOKUP_JOIN_SQL = _CHAIN + """
SELECT v.visit_id, v.patient_id, v.visit_date, kp.date_of_birth
FROM typed_visits v LEFT JOIN kept_patients kp ON v.patient_id = kp.patient_id"""

NOT_NULL_CHECK_SQL = f"WITH {TYPED_VISITS.strip()}" + """
SELECT visit_id, patient_id, provider_id, visit_date, 'NULL_VIOLATION' AS quarantine_rule, 'ERROR' AS severity
FROM typed_visits
WHERE visit_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR visit_date IS NULL"""

DUPLICATE_CHECK_SQL = f"""
WITH l AS (
  SELECT {tok('visit_id')} AS visit_id, upper({tok('test_name')}) AS test_name, {tok('test_value')} AS test_value,
         accession_no FROM lab_results),
p AS (SELECT * FROM l WHERE visit_id IS NOT NULL AND test_name IS NOT NULL AND test_value IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY visit_id, test_name) AS copies FROM p)
SELECT visit_id, test_name, test_value, accession_no, copies FROM c WHERE copies > 1"""

QUARANTINE_SPLIT_SQL = f"WITH {TYPED_VISITS.strip()}" + """
SELECT visit_id, billable_amount, coalesce(billable_amount < 0, FALSE) AS rejected,
       CASE WHEN billable_amount < 0 THEN 'NEGATIVE_AMOUNT' END AS quarantine_rule,
       CASE WHEN billable_amount < 0 THEN 'ERROR' END AS severity
FROM typed_visits"""

CLEAN_NAMES_SQL = f"""
SELECT {tok('patient_id')} AS patient_id, {title(strip(tok('first_name')))} AS first_name,
       {title(strip(tok('last_name')))} AS last_name
FROM patient_records"""

MASK_NAMES_SQL = f"""
WITH c AS ({CLEAN_NAMES_SQL})
SELECT patient_id, CASE WHEN length(first_name) > 0 THEN first_name[1] || '*****' END AS first_name,
       CASE WHEN length(last_name) > 0 THEN last_name[1] || '*****' END AS last_name
FROM c"""

HASH_PATIENT_IDS_SQL = f"""
SELECT DISTINCT {tok('patient_id')} AS patient_id, sha256({tok('patient_id')}) AS patient_id_hash
FROM patient_records WHERE {tok('patient_id')} IS NOT NULL"""

NORMALIZE_TEST_NAMES_SQL = f"""
SELECT {tok('test_name')} AS test_name_raw, upper({tok('test_name')}) AS test_name, count(*) AS rows
FROM lab_results WHERE {tok('test_name')} IS NOT NULL GROUP BY 1, 2"""

NORMALIZE_CODES_SQL = f"""
WITH u AS (
  SELECT 'visits' AS source, {tok('icd_code')} AS code_raw FROM visit_records
  UNION ALL SELECT 'reference', {tok('diagnosis_code')} FROM icd_codes)
SELECT source, code_raw, {code('code_raw')} AS code, count(*) AS rows FROM u GROUP BY source, code_raw"""


def _us_to_iso(s: str) -> str:
    return f"substr({s}, 7, 4) || '-' || substr({s}, 1, 2) || '-' || substr({s}, 4, 2)"


PARSE_DATES_SQL = f"""
WITH t AS (
  SELECT {tok('visit_date')} AS date_text, count(*) AS rows FROM visit_records
  WHERE {tok('visit_date')} IS NOT NULL GROUP BY 1),
s AS (SELECT date_text, rows, {strip('date_text')} AS s FROM t),
a AS (
  SELECT date_text, rows,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(s AS TIMESTAMP) END AS f1,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND substr(s, 12, 2) < '24' THEN TRY_CAST(s AS TIMESTAMP) END AS f2,
    CASE WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST({_us_to_iso('s')} AS TIMESTAMP) END AS f3
  FROM s)
SELECT date_text, coalesce(f1, f2, f3) AS parsed,
       CAST(CASE WHEN f1 IS NOT NULL THEN 1 WHEN f2 IS NOT NULL THEN 2 WHEN f3 IS NOT NULL THEN 3 END AS INTEGER) AS format_index,
       rows
FROM a"""
