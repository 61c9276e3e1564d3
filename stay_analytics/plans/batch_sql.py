"""DuckDB SQL stating the results of the batch jobs in :mod:`stay_analytics.plans.batch`.

Each constant is the SQL of one job, over the tables registered as views
under their names (``admission_messages``, ``patient_versions``,
``stay_facts``, ``department_units``), with the session time zone UTC.  The
SQL is written independently of the Spark code, row by row where that is
simplest (self-joins, hour grids), so comparing the two checks the Spark
plans.  ``ORACLE_SQL`` maps job names to their SQL.
"""

from __future__ import annotations

# The load time the jobs use.
AS_OF_SQL = "TIMESTAMPTZ '2025-03-30 00:00:00+00'"

# Event time text: date, T or space, time, optional 1-6 digit fraction,
# optional Z or +HH:MM / -HH:MM.
_TIME_RE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def _h60(expr: str) -> str:
    return f"('0x' || substr(sha256({expr}), 1, 15))::BIGINT"


def _part(expr: str) -> str:
    return f"coalesce('=' || CAST({expr} AS VARCHAR), '-')"


def _key(*exprs: str) -> str:
    return _h60(" || '||' || ".join(_part(e) for e in exprs))


def _text_field(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


def _int_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN "
        f"CASE WHEN TRY_CAST(json_extract_string(j, '$.{name}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS INTEGER) END END"
    )


def _time_field(name: str) -> str:
    t = f"(CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END)"
    return (
        f"CASE WHEN regexp_matches({t}, '{_TIME_RE}') THEN "
        f"TRY_CAST(regexp_extract({t}, '{_TIME_RE}', 1) || 'T' || regexp_extract({t}, '{_TIME_RE}', 2) || "
        f"CASE WHEN regexp_extract({t}, '{_TIME_RE}', 4) IN ('', 'Z') THEN '+00:00' "
        f"ELSE regexp_extract({t}, '{_TIME_RE}', 4) END AS TIMESTAMPTZ) END"
    )


# Messages with their payload decoded and a flag for "one JSON object".
DECODED_CTE = """
decoded AS (
  SELECT m.*, CASE WHEN payload IS NULL THEN NULL ELSE decode(payload) END AS txt
  FROM admission_messages m
),
checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
  FROM decoded
),
read AS (
  SELECT *, coalesce(obj, false) AS is_obj, CASE WHEN obj THEN CAST(txt AS JSON) END AS j
  FROM checked
)"""

# Parsed event fields, one row per message, no repair.
PARSED_CTE = (
    DECODED_CTE
    + """,
parsed AS (
  SELECT event_seq, partition_no, partition_offset, arrival_ts, payload, txt, is_obj, j,
    """
    + _text_field("patient_id")
    + """ AS patient_id,
    """
    + _text_field("gender")
    + """ AS gender,
    """
    + _int_field("age")
    + """ AS age,
    """
    + _text_field("department")
    + """ AS department,
    """
    + _time_field("admission_time")
    + """ AS admission_time,
    """
    + _time_field("discharge_time")
    + """ AS discharge_time,
    """
    + _int_field("bed_id")
    + """ AS bed_id,
    """
    + _int_field("hospital_id")
    + """ AS hospital_id
  FROM read
)"""
)

# Silver: parsed fields with the two repairs.
CLEAN_CTE = (
    PARSED_CTE
    + f""",
clean AS (
  SELECT event_seq, patient_id, gender,
    CASE WHEN age > 100 THEN CAST(1 + {_h60("coalesce(patient_id, '<null>')")} % 90 AS INTEGER) ELSE age END AS age,
    department,
    CASE WHEN admission_time IS NULL OR admission_time > {AS_OF_SQL} THEN {AS_OF_SQL} ELSE admission_time END AS admission_time,
    discharge_time, bed_id, hospital_id
  FROM parsed
),
stays AS (
  SELECT DISTINCT * FROM clean
),
latest AS (
  SELECT event_seq, patient_id, gender, age, department, admission_time, discharge_time, bed_id, hospital_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admission_time DESC, event_seq DESC) AS rn
    FROM stays
  ) WHERE rn = 1
)"""
)

_SILVER_COLS = (
    "event_seq, patient_id, gender, age, department, admission_time, discharge_time, bed_id, hospital_id"
)

PARSE_ADMISSION_PAYLOADS_SQL = f"WITH {PARSED_CTE} SELECT {_SILVER_COLS} FROM parsed"

CLEAN_ADMISSIONS_BATCH_SQL = f"WITH {CLEAN_CTE} SELECT {_SILVER_COLS} FROM clean"

LATEST_ADMISSION_PER_PATIENT_SQL = f"WITH {CLEAN_CTE} SELECT * FROM latest"

DEDUP_ADMISSIONS_BATCH_SQL = """
SELECT event_seq, partition_no, partition_offset, arrival_ts, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY event_seq) AS rn
  FROM admission_messages
) WHERE rn = 1"""

SILVER_WITH_DEDUP_SQL = (
    f"WITH {CLEAN_CTE} SELECT {_SILVER_COLS} FROM stays WHERE event_seq IN ("
    "SELECT min(event_seq) FROM admission_messages GROUP BY payload)"
)

MALFORMED_MESSAGE_REPORT_SQL = f"""
WITH {DECODED_CTE}
SELECT event_seq, partition_no, partition_offset, arrival_ts,
  CASE WHEN payload IS NULL THEN 'null'
       WHEN regexp_matches(txt, '^\\s*$') THEN 'empty'
       ELSE 'not_json_object' END AS reason,
  CAST(octet_length(payload) AS INTEGER) AS payload_bytes,
  txt AS payload_text
FROM read WHERE NOT is_obj"""

SCD2_INIT_PATIENTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT patient_id, gender, age, {AS_OF_SQL} AS effective_from,
  {_key("patient_id", f"epoch_us({AS_OF_SQL})")} AS surrogate_key,
  CAST(NULL AS TIMESTAMPTZ) AS effective_to, true AS is_current
FROM latest"""

DETECT_PATIENT_CHANGES_SQL = f"""
WITH {CLEAN_CTE},
cur AS (SELECT * FROM patient_versions WHERE is_current)
SELECT l.patient_id, l.gender, l.age,
  CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.patient_id IS NOT DISTINCT FROM l.patient_id
                      AND c.gender IS NOT DISTINCT FROM l.gender AND c.age IS NOT DISTINCT FROM l.age) THEN 'same'
       WHEN EXISTS (SELECT 1 FROM cur c WHERE c.patient_id IS NOT DISTINCT FROM l.patient_id) THEN 'changed'
       ELSE 'new' END AS change
FROM latest l"""

_LABELS_CTE = """
cur AS (SELECT * FROM patient_versions WHERE is_current),
labels AS (
  SELECT l.patient_id, l.gender, l.age,
    CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.patient_id IS NOT DISTINCT FROM l.patient_id
                        AND c.gender IS NOT DISTINCT FROM l.gender AND c.age IS NOT DISTINCT FROM l.age) THEN 'same'
         WHEN EXISTS (SELECT 1 FROM cur c WHERE c.patient_id IS NOT DISTINCT FROM l.patient_id) THEN 'changed'
         ELSE 'new' END AS change
  FROM latest l
)"""

SCD2_APPLY_PATIENTS_SQL = f"""
WITH {CLEAN_CTE},{_LABELS_CTE}
SELECT v.patient_id, v.gender, v.age, v.effective_from, v.surrogate_key,
  CASE WHEN v.is_current AND EXISTS (SELECT 1 FROM labels b WHERE b.change = 'changed'
        AND b.patient_id IS NOT DISTINCT FROM v.patient_id) THEN {AS_OF_SQL} ELSE v.effective_to END AS effective_to,
  CASE WHEN v.is_current AND EXISTS (SELECT 1 FROM labels b WHERE b.change = 'changed'
        AND b.patient_id IS NOT DISTINCT FROM v.patient_id) THEN false ELSE v.is_current END AS is_current
FROM patient_versions v
UNION ALL
SELECT patient_id, gender, age, {AS_OF_SQL}, {_key("patient_id", f"epoch_us({AS_OF_SQL})")},
  CAST(NULL AS TIMESTAMPTZ), true
FROM labels WHERE change IN ('new', 'changed')"""

BUILD_DEPARTMENT_DIM_SQL = f"""
WITH {CLEAN_CTE}
SELECT {_key("department", "hospital_id")} AS surrogate_key, department, hospital_id
FROM (SELECT DISTINCT department, hospital_id FROM latest)"""


def _fact_sql(source: str, patients: str, departments: str) -> str:
    return f"""
SELECT {_key("s.patient_id", "s.event_seq", "p.surrogate_key")} AS fact_record_id,
  s.patient_id, s.event_seq, p.surrogate_key AS patient_sk, d.surrogate_key AS department_sk,
  s.admission_time, s.discharge_time,
  CAST(timezone('UTC', s.admission_time) AS DATE) AS admission_date,
  CAST(floor(epoch(s.discharge_time)) - floor(epoch(s.admission_time)) AS DOUBLE) / 3600.0 AS length_of_stay_hours,
  coalesce(s.discharge_time > {AS_OF_SQL}, false) AS is_currently_admitted,
  s.bed_id, {AS_OF_SQL} AS record_ingestion_timestamp
FROM {source} s
LEFT JOIN (SELECT * FROM {patients} WHERE is_current AND patient_id IS NOT NULL) p ON p.patient_id = s.patient_id
LEFT JOIN {departments} d ON d.department = s.department AND d.hospital_id = s.hospital_id"""


BUILD_STAY_FACT_SQL = f"WITH {CLEAN_CTE} {_fact_sql('latest', 'patient_versions', 'department_units')}"

ADMISSION_HISTORY_FACT_SQL = f"WITH {CLEAN_CTE} {_fact_sql('stays', 'patient_versions', 'department_units')}"

MESSAGES_TO_OVERSTAYS_SQL = f"""
WITH {CLEAN_CTE},
pats AS (
  SELECT patient_id, gender, age, {_key("patient_id", f"epoch_us({AS_OF_SQL})")} AS surrogate_key, true AS is_current
  FROM latest
),
depts AS (
  SELECT {_key("department", "hospital_id")} AS surrogate_key, department, hospital_id
  FROM (SELECT DISTINCT department, hospital_id FROM latest)
),
facts AS ({_fact_sql('latest', 'pats', 'depts')})
SELECT d.department, p.gender, count(f.fact_record_id) AS overstay_count
FROM facts f JOIN pats p ON f.patient_sk = p.surrogate_key JOIN depts d ON f.department_sk = d.surrogate_key
WHERE f.length_of_stay_hours > 50
GROUP BY d.department, p.gender"""

PATIENT_RECORD_HASHES_SQL = f"""
WITH {CLEAN_CTE}
SELECT patient_id, gender, age,
  sha256(coalesce(gender, 'NA') || '||' || coalesce(CAST(age AS VARCHAR), 'NA')) AS record_hash
FROM latest"""

# KPI views over the stored star ------------------------------------------------

_PSTAR = "stay_facts f JOIN patient_versions p ON f.patient_sk = p.surrogate_key"
_FSTAR = _PSTAR + " JOIN department_units d ON f.department_sk = d.surrogate_key"

BED_OCCUPANCY_SQL = f"""
SELECT p.gender,
  100.0 * CAST(count(*) FILTER (WHERE f.bed_id IS NOT NULL AND f.is_currently_admitted) AS DOUBLE)
    / nullif(CAST(count(*) FILTER (WHERE f.bed_id IS NOT NULL) AS DOUBLE), 0) AS bed_occupancy_percent
FROM {_PSTAR} GROUP BY p.gender"""

BED_TURNOVER_RATE_SQL = f"""
SELECT p.gender,
  CAST(count(DISTINCT f.fact_record_id) AS DOUBLE) / nullif(CAST(count(DISTINCT f.bed_id) AS DOUBLE), 0) AS bed_turnover_rate
FROM {_PSTAR} GROUP BY p.gender"""

PATIENT_DEMOGRAPHICS_SQL = f"""
SELECT p.gender, count(f.fact_record_id) FILTER (WHERE f.is_currently_admitted) AS total_patients
FROM {_PSTAR} GROUP BY p.gender"""

AVG_TREATMENT_DURATION_SQL = f"""
SELECT d.department, p.gender, avg(f.length_of_stay_hours) AS avg_treatment_duration
FROM {_FSTAR} GROUP BY d.department, p.gender"""

TREATMENT_DURATION_SUMMARY_SQL = AVG_TREATMENT_DURATION_SQL

PATIENT_VOLUME_TREND_SQL = f"""
SELECT f.admission_date, p.gender, count(DISTINCT f.fact_record_id) AS patient_count
FROM {_PSTAR} GROUP BY f.admission_date, p.gender"""

DEPARTMENT_INFLOW_SQL = f"""
SELECT d.department, p.gender, count(f.fact_record_id) FILTER (WHERE f.is_currently_admitted) AS patient_count
FROM {_FSTAR} GROUP BY d.department, p.gender"""

OVERSTAY_PATIENTS_SQL = f"""
SELECT d.department, p.gender, count(f.fact_record_id) AS overstay_count
FROM {_FSTAR} WHERE f.length_of_stay_hours > 50 GROUP BY d.department, p.gender"""

OVERSTAY_STAYS_SQL = f"""
SELECT f.fact_record_id, d.department, d.hospital_id, p.gender, f.admission_time,
  f.length_of_stay_hours, f.is_currently_admitted
FROM {_FSTAR} WHERE f.length_of_stay_hours > 50"""

STAY_REPORT_WIDE_SQL = f"""
SELECT f.*, p.patient_id, p.gender, p.age, d.department, d.hospital_id
FROM {_FSTAR}"""

BED_OCCUPANCY_BY_HOSPITAL_SQL = f"""
SELECT d.hospital_id, d.department,
  100.0 * CAST(count(*) FILTER (WHERE f.bed_id IS NOT NULL AND f.is_currently_admitted) AS DOUBLE)
    / nullif(CAST(count(*) FILTER (WHERE f.bed_id IS NOT NULL) AS DOUBLE), 0) AS occupancy_percent,
  count(DISTINCT f.bed_id) FILTER (WHERE f.is_currently_admitted) AS beds_in_use
FROM {_FSTAR} GROUP BY d.hospital_id, d.department"""

_DFACTS = "stay_facts f JOIN department_units d ON f.department_sk = d.surrogate_key"

LOS_HISTOGRAM_SQL = f"""
SELECT d.department,
  CASE WHEN f.length_of_stay_hours IS NULL THEN 'unknown'
       WHEN f.length_of_stay_hours < 0 THEN 'negative'
       WHEN f.length_of_stay_hours < 4 THEN '0-4'
       WHEN f.length_of_stay_hours < 12 THEN '4-12'
       WHEN f.length_of_stay_hours < 24 THEN '12-24'
       WHEN f.length_of_stay_hours < 48 THEN '24-48'
       WHEN f.length_of_stay_hours < 72 THEN '48-72'
       WHEN f.length_of_stay_hours < 168 THEN '72-168'
       ELSE '168+' END AS band,
  count(*) AS stays
FROM {_DFACTS} GROUP BY 1, 2"""

LOS_PERCENTILES_EXACT_SQL = f"""
WITH v AS (
  SELECT d.department, f.length_of_stay_hours AS x,
    row_number() OVER (PARTITION BY d.department ORDER BY f.length_of_stay_hours) AS pos,
    count(*) OVER (PARTITION BY d.department) AS n
  FROM {_DFACTS} WHERE f.length_of_stay_hours IS NOT NULL
)
SELECT department, max(n) AS stays,
  max(x) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50_hours,
  max(x) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90_hours,
  max(x) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99_hours
FROM v GROUP BY department"""

GOLD_ROW_COUNTS_SQL = """
SELECT 'patient_versions' AS table_name, count(*) AS row_count FROM patient_versions
UNION ALL SELECT 'department_units', count(*) FROM department_units
UNION ALL SELECT 'stay_facts', count(*) FROM stay_facts"""

GOLD_INTEGRITY_REPORT_SQL = """
WITH pv AS (SELECT *, row_number() OVER () AS rid FROM patient_versions)
SELECT 'duplicate_patient_key' AS check_name,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM patient_versions GROUP BY surrogate_key HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_department_key',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM department_units GROUP BY surrogate_key HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_fact_id',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM stay_facts GROUP BY fact_record_id HAVING count(*) > 1))
UNION ALL SELECT 'several_current',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM patient_versions WHERE is_current GROUP BY patient_id HAVING count(*) > 1))
UNION ALL SELECT 'overlapping_versions',
  (SELECT count(*) FROM pv a WHERE EXISTS (
     SELECT 1 FROM pv b WHERE b.rid <> a.rid AND b.patient_id IS NOT DISTINCT FROM a.patient_id
       AND a.effective_from < coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND b.effective_from < coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND a.effective_from < coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND b.effective_from < coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')))
UNION ALL SELECT 'fact_patient_unmatched',
  (SELECT count(*) FROM stay_facts f WHERE f.patient_sk IS NULL
     OR NOT EXISTS (SELECT 1 FROM patient_versions p WHERE p.surrogate_key = f.patient_sk))
UNION ALL SELECT 'fact_department_unmatched',
  (SELECT count(*) FROM stay_facts f WHERE f.department_sk IS NULL
     OR NOT EXISTS (SELECT 1 FROM department_units d WHERE d.surrogate_key = f.department_sk))"""

PATIENT_AS_OF_LOOKUP_SQL = """
SELECT * FROM patient_versions
WHERE effective_from <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND (effective_to IS NULL OR effective_to > TIMESTAMPTZ '2025-02-01 00:00:00+00')"""

# Raw message reports ----------------------------------------------------------

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT event_seq, count(*) AS copies,
  count(DISTINCT {'p': partition_no, 'o': partition_offset, 'a': arrival_ts, 'b': payload}) = 1 AS identical
FROM admission_messages GROUP BY event_seq HAVING count(*) > 1"""

RESENT_PAYLOAD_REPORT_SQL = """
SELECT min(event_seq) AS first_event_seq, max(event_seq) AS last_event_seq,
  count(DISTINCT event_seq) AS deliveries, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM admission_messages WHERE payload IS NOT NULL
GROUP BY payload HAVING count(DISTINCT event_seq) >= 2"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT partition_no, partition_offset FROM admission_messages),
n AS (SELECT *, lead(partition_offset) OVER (PARTITION BY partition_no ORDER BY partition_offset) AS nxt FROM o)
SELECT partition_no, partition_offset + 1 AS first_missing, nxt - 1 AS last_missing,
  nxt - partition_offset - 1 AS missing_count
FROM n WHERE nxt > partition_offset + 1"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {PARSED_CTE}
SELECT event_seq, patient_id, admission_time, arrival_ts,
  CAST(epoch_us(arrival_ts) - epoch_us(admission_time) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM parsed
WHERE admission_time IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(admission_time) > 72 * 3600000000"""

DATA_QUALITY_DAILY_SQL = f"""
WITH {PARSED_CTE}
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date,
  count(*) AS messages,
  count(*) FILTER (WHERE NOT is_obj) AS unreadable,
  count(*) FILTER (WHERE age > 100) AS age_repaired,
  count(*) FILTER (WHERE admission_time IS NULL) AS admission_missing,
  count(*) FILTER (WHERE admission_time > {AS_OF_SQL}) AS admission_future,
  count(*) FILTER (WHERE discharge_time IS NULL) AS discharge_missing,
  CAST(sum((patient_id IS NULL)::INT + (gender IS NULL)::INT + (age IS NULL)::INT + (department IS NULL)::INT
    + (admission_time IS NULL)::INT + (discharge_time IS NULL)::INT + (bed_id IS NULL)::INT
    + (hospital_id IS NULL)::INT) AS BIGINT) AS field_nulls,
  count(*) - count(DISTINCT event_seq) AS repeated
FROM parsed GROUP BY 1"""

# Unicode White_Space characters, trimmed around department names.
_WS = (
    "[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

DEPARTMENT_SPELLING_VARIANTS_SQL = f"""
WITH {CLEAN_CTE},
c AS (
  SELECT lower(regexp_replace(department, '^{_WS}+|{_WS}+$', '', 'g')) AS folded, department AS spelling, count(*) AS messages
  FROM clean WHERE department IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM c WHERE folded IN (SELECT folded FROM c GROUP BY folded HAVING count(*) >= 2)"""

PATIENT_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT patient_id, count(*) AS messages, count(DISTINCT gender) AS genders, min(age) AS min_age, max(age) AS max_age
FROM stays WHERE patient_id IS NOT NULL GROUP BY patient_id
HAVING count(DISTINCT gender) >= 2 OR max(age) - min(age) > 1"""

UNKNOWN_DEPARTMENT_PAIRS_SQL = f"""
WITH {CLEAN_CTE}
SELECT department, hospital_id, count(*) AS messages, count(DISTINCT patient_id) AS patients FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM department_units d WHERE d.department = c.department
                    AND d.hospital_id = c.hospital_id)
GROUP BY department, hospital_id"""

STAYS_WITH_PATIENT_AT_ADMISSION_SQL = """
WITH s AS (
  SELECT f.fact_record_id, f.admission_time, o.patient_id
  FROM stay_facts f LEFT JOIN patient_versions o ON o.surrogate_key = f.patient_sk
)
SELECT s.fact_record_id, s.patient_id, s.admission_time, v.surrogate_key AS version_key, v.gender, v.age
FROM s LEFT JOIN patient_versions v ON v.patient_id = s.patient_id
  AND v.effective_from <= s.admission_time
  AND (v.effective_to IS NULL OR v.effective_to > s.admission_time)"""

DEPARTMENT_DIM_CHANGES_SQL = f"""
WITH {CLEAN_CTE},
rebuilt AS (SELECT DISTINCT department, hospital_id FROM latest),
stored AS (SELECT DISTINCT department, hospital_id FROM department_units)
SELECT department, hospital_id, 'added' AS change FROM rebuilt r
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.department IS NOT DISTINCT FROM r.department AND s.hospital_id IS NOT DISTINCT FROM r.hospital_id)
UNION ALL
SELECT department, hospital_id, 'removed' FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE s.department IS NOT DISTINCT FROM r.department AND s.hospital_id IS NOT DISTINCT FROM r.hospital_id)"""

# Stay analytics -------------------------------------------------------------------

ADMISSIONS_BY_DAY_DEPARTMENT_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(timezone('UTC', admission_time) AS DATE) AS admission_date, hospital_id, department,
  count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM stays GROUP BY 1, 2, 3"""

BUSIEST_BEDS_TOP_K_SQL = f"""
WITH {CLEAN_CTE},
c AS (SELECT hospital_id, bed_id, count(*) AS stays FROM stays
      WHERE hospital_id IS NOT NULL AND bed_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hospital_id ORDER BY stays DESC, bed_id) AS INTEGER) AS bed_rank FROM c)
SELECT * FROM r WHERE bed_rank <= 10"""

CENSUS_BY_HOSPITAL_DEPARTMENT_SQL = f"""
WITH {CLEAN_CTE}
SELECT hospital_id, department,
  count(*) FILTER (WHERE discharge_time > {AS_OF_SQL}) AS inpatients,
  count(*) FILTER (WHERE admission_time > {AS_OF_SQL} - INTERVAL 24 HOURS AND admission_time <= {AS_OF_SQL}) AS admitted_today
FROM latest GROUP BY 1, 2"""

READMISSIONS_30D_SQL = f"""
WITH {CLEAN_CTE},
o AS (
  SELECT patient_id, event_seq, admission_time,
    lag(event_seq) OVER w AS previous_event_seq, lag(discharge_time) OVER w AS prev_end
  FROM stays WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY admission_time, event_seq)
)
SELECT patient_id, event_seq, previous_event_seq,
  CAST(epoch_us(admission_time) - epoch_us(prev_end) AS DOUBLE) / 3600000000.0 AS hours_since_discharge
FROM o WHERE prev_end IS NOT NULL AND admission_time >= prev_end
  AND epoch_us(admission_time) - epoch_us(prev_end) <= 720 * 3600000000"""

BED_TURNAROUND_HOURS_SQL = f"""
WITH {CLEAN_CTE},
o AS (
  SELECT hospital_id, bed_id, admission_time,
    lag(discharge_time) OVER (PARTITION BY hospital_id, bed_id ORDER BY admission_time, event_seq) AS prev_end
  FROM stays
  WHERE hospital_id IS NOT NULL AND bed_id IS NOT NULL
    AND (discharge_time IS NULL OR discharge_time > admission_time)
),
t AS (
  SELECT hospital_id, bed_id,
    CAST(epoch_us(admission_time) - epoch_us(prev_end) AS DOUBLE) / 3600000000.0 AS idle
  FROM o WHERE prev_end IS NOT NULL AND admission_time >= prev_end
)
SELECT hospital_id, bed_id, count(*) AS turnarounds, avg(idle) AS avg_idle_hours,
  min(idle) AS min_idle_hours, max(idle) AS max_idle_hours
FROM t GROUP BY hospital_id, bed_id"""

BED_CONFLICTS_SQL = f"""
WITH {CLEAN_CTE},
s AS (
  SELECT *, row_number() OVER () AS rid FROM stays
  WHERE hospital_id IS NOT NULL AND bed_id IS NOT NULL
    AND (discharge_time IS NULL OR discharge_time > admission_time)
),
pairs AS (
  SELECT a.hospital_id, a.bed_id, count(*) AS overlapping_pairs
  FROM s a JOIN s b ON a.hospital_id = b.hospital_id AND a.bed_id = b.bed_id AND a.rid < b.rid
  WHERE a.admission_time < coalesce(b.discharge_time, TIMESTAMPTZ '9999-12-31 00:00:00+00')
    AND b.admission_time < coalesce(a.discharge_time, TIMESTAMPTZ '9999-12-31 00:00:00+00')
  GROUP BY 1, 2
),
conc AS (
  SELECT a.hospital_id, a.bed_id, a.rid, count(*) AS active
  FROM s a JOIN s b ON a.hospital_id = b.hospital_id AND a.bed_id = b.bed_id
  WHERE b.admission_time <= a.admission_time
    AND coalesce(b.discharge_time, TIMESTAMPTZ '9999-12-31 00:00:00+00') > a.admission_time
  GROUP BY 1, 2, 3
)
SELECT p.hospital_id, p.bed_id,
  (SELECT count(*) FROM stays t WHERE t.hospital_id = p.hospital_id AND t.bed_id = p.bed_id) AS stays,
  p.overlapping_pairs,
  (SELECT max(active) FROM conc c WHERE c.hospital_id = p.hospital_id AND c.bed_id = p.bed_id) AS max_concurrent
FROM pairs p"""

HOURLY_CENSUS_TIMELINE_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT * FROM stays WHERE hospital_id IS NOT NULL),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-03-29 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
hosp AS (SELECT DISTINCT hospital_id FROM s)
SELECT hosp.hospital_id, h.hour_start,
  (SELECT count(*) FROM s WHERE s.hospital_id = hosp.hospital_id AND s.admission_time <= h.hour_start
     AND (s.discharge_time IS NULL OR s.discharge_time > h.hour_start)
     AND (s.discharge_time IS NULL OR s.discharge_time > s.admission_time)) AS census
FROM hosp, h"""

_NAMES = "map {'emergency': 'Emergency', 'surgery': 'Surgery', 'icu': 'ICU', 'pediatrics': 'Pediatrics', 'maternity': 'Maternity', 'oncology': 'Oncology', 'cardiology': 'Cardiology'}"


def _folded(column: str) -> str:
    return f"lower(regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g'))"


STANDARDISE_SILVER_SQL = f"""
WITH {CLEAN_CTE},
kept AS (
  SELECT DISTINCT clean.* FROM clean JOIN read USING (event_seq)
  WHERE is_obj AND event_seq IN (SELECT min(event_seq) FROM admission_messages GROUP BY payload)
),
valid AS (
  SELECT *, CASE WHEN {_folded('gender')} IN ('male', 'm') THEN 'Male' WHEN {_folded('gender')} IN ('female', 'f') THEN 'Female' END AS g,
    CASE WHEN age BETWEEN 1 AND 100 THEN age END AS a, {_NAMES}[{_folded('department')}] AS d,
    CASE WHEN bed_id BETWEEN 1 AND 500 THEN bed_id END AS b, CASE WHEN hospital_id BETWEEN 1 AND 7 THEN hospital_id END AS h
  FROM kept
)
SELECT event_seq, {_folded('patient_id')} AS patient_id, g AS gender, a AS age, d AS department, admission_time, discharge_time,
  b AS bed_id, h AS hospital_id,
  list_filter([CASE WHEN gender IS NOT NULL AND g IS NULL THEN 'gender' END, CASE WHEN age IS NOT NULL AND a IS NULL THEN 'age' END,
    CASE WHEN department IS NOT NULL AND d IS NULL THEN 'department' END, CASE WHEN bed_id IS NOT NULL AND b IS NULL THEN 'bed_id' END,
    CASE WHEN hospital_id IS NOT NULL AND h IS NULL THEN 'hospital_id' END], lambda x: x IS NOT NULL) AS rejected
FROM valid"""

CARE_EPISODES_SQL = f"""
WITH {CLEAN_CTE},
s AS (
  SELECT DISTINCT *, greatest(admission_time, coalesce(discharge_time, admission_time)) AS ended FROM clean
  WHERE patient_id IS NOT NULL AND event_seq IN (SELECT min(event_seq) FROM admission_messages GROUP BY payload)
),
w AS (
  SELECT *, max(ended) OVER (p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    lag(hospital_id) OVER p IS DISTINCT FROM hospital_id OR lag(department) OVER p IS DISTINCT FROM department AS moved
  FROM s WINDOW p AS (PARTITION BY patient_id ORDER BY admission_time, event_seq)
),
e AS (
  SELECT *, coalesce(admission_time > before + INTERVAL 24 HOUR, true) AS opens,
    sum(coalesce(admission_time > before + INTERVAL 24 HOUR, true)::INT) OVER (PARTITION BY patient_id ORDER BY admission_time, event_seq) AS n
  FROM w
)
SELECT patient_id, min(admission_time) AS episode_start, max(ended) AS episode_end, count(*) AS stays,
  count(*) FILTER (WHERE moved AND NOT opens) AS transfers
FROM e GROUP BY patient_id, n"""

PATIENT_PATHWAYS_SQL = f"""
WITH {CLEAN_CTE},
s AS (
  SELECT DISTINCT *, greatest(admission_time, coalesce(discharge_time, admission_time)) AS ended, coalesce({_NAMES}[{_folded('department')}], 'unknown') AS d
  FROM clean
  WHERE patient_id <> '00000000-0000-0000-0000-000000000000' AND event_seq IN (SELECT min(event_seq) FROM admission_messages GROUP BY payload)
),
w AS (SELECT *, max(ended) OVER (PARTITION BY patient_id ORDER BY admission_time, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s),
e AS (
  SELECT *, sum(coalesce(admission_time > before + INTERVAL 24 HOUR, true)::INT) OVER (PARTITION BY patient_id ORDER BY admission_time, event_seq) AS n FROM w
),
episodes AS (
  SELECT patient_id, list(d ORDER BY admission_time, event_seq) AS ds, epoch_us(max(ended)) - epoch_us(min(admission_time)) AS us FROM e GROUP BY patient_id, n
),
named AS (SELECT *, array_to_string(list_filter(ds, lambda d, i: i = 1 OR d <> ds[i - 1]), ' > ') AS pathway FROM episodes)
SELECT pathway, count(*) AS episodes, count(DISTINCT patient_id) AS patients, median(us) / 3600000000.0 AS median_hours FROM named GROUP BY pathway"""

TRACE_MESSAGES_TO_REPORTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT event_seq, clean.patient_id,
  CASE WHEN NOT is_obj THEN 'unreadable' WHEN clean.patient_id IS NULL THEN 'no_patient' WHEN latest.event_seq <> clean.event_seq THEN 'superseded'
       WHEN clean.department IS NULL OR clean.hospital_id IS NULL THEN 'no_department' ELSE 'reported' END AS outcome,
  CASE WHEN latest.event_seq <> clean.event_seq THEN latest.event_seq END AS replaced_by
FROM clean JOIN (SELECT DISTINCT event_seq, is_obj FROM read) USING (event_seq) LEFT JOIN latest ON latest.patient_id = clean.patient_id"""

ERASE_PATIENTS_SQL = """
WITH ids AS (
  SELECT DISTINCT lower(patient_id) AS id FROM patient_versions
  WHERE regexp_full_match(lower(patient_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{11}f')
),
gone AS (
  SELECT 'admission_messages' AS table_name, coalesce((SELECT bool_or(contains(lower(decode(payload)), id)) FROM ids), false) AS g FROM admission_messages
  UNION ALL SELECT 'patient_versions', coalesce(lower(patient_id) IN (FROM ids), false) FROM patient_versions
  UNION ALL SELECT 'stay_facts', coalesce(patient_sk IN (SELECT surrogate_key FROM patient_versions WHERE lower(patient_id) IN (FROM ids)), false) FROM stay_facts
)
SELECT table_name, count(*) FILTER (WHERE g) AS removed_rows, count(*) FILTER (WHERE NOT g) AS kept_rows FROM gone GROUP BY table_name"""

# Minutes would be too coarse, so each bed's day is cut at every start and end that it has.
BED_UTILISATION_DAILY_SQL = f"""
WITH {CLEAN_CTE},
s AS (
  SELECT hospital_id, bed_id, epoch_us(admission_time) AS a, coalesce(epoch_us(discharge_time), 9223372036854775807) AS z FROM stays
  WHERE hospital_id BETWEEN 1 AND 7 AND bed_id BETWEEN 1 AND 500 AND coalesce(discharge_time > admission_time, true)
),
days AS (SELECT epoch_us(d) AS day_a, epoch_us(d) + 86400000000 AS day_z FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-30', INTERVAL 1 DAY) r(d)),
cuts AS (
  SELECT DISTINCT hospital_id, bed_id, day_a, day_z, t
  FROM (SELECT hospital_id, bed_id, unnest([a, z]) AS edge FROM s) JOIN days ON true, unnest([day_a, day_z, least(greatest(edge, day_a), day_z)]) u(t)
),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY hospital_id, bed_id, day_a ORDER BY t) AS next FROM cuts),
used AS (
  SELECT hospital_id, day_a, sum(next - t) AS us FROM pieces p
  WHERE next > t AND EXISTS (SELECT 1 FROM s WHERE s.hospital_id = p.hospital_id AND s.bed_id = p.bed_id AND s.a <= p.t AND s.z > p.t)
  GROUP BY 1, 2
)
SELECT CAST(h AS INTEGER) AS hospital_id, CAST(make_timestamp(days.day_a) AS DATE) AS day, coalesce(us, 0) / 3600000000.0 AS occupied_bed_hours,
  100 * coalesce(us, 0) / 3600000000.0 / 12000 AS utilisation_percent
FROM range(1, 8) r(h) JOIN days ON true LEFT JOIN used ON used.hospital_id = h AND used.day_a = days.day_a"""

ORACLE_SQL = {
    "standardise_silver": STANDARDISE_SILVER_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "patient_pathways": PATIENT_PATHWAYS_SQL,
    "trace_messages_to_reports": TRACE_MESSAGES_TO_REPORTS_SQL,
    "erase_patients": ERASE_PATIENTS_SQL,
    "bed_utilisation_daily": BED_UTILISATION_DAILY_SQL,
    "parse_admission_payloads": PARSE_ADMISSION_PAYLOADS_SQL,
    "clean_admissions_batch": CLEAN_ADMISSIONS_BATCH_SQL,
    "dedup_admissions_batch": DEDUP_ADMISSIONS_BATCH_SQL,
    "silver_with_dedup": SILVER_WITH_DEDUP_SQL,
    "malformed_message_report": MALFORMED_MESSAGE_REPORT_SQL,
    "latest_admission_per_patient": LATEST_ADMISSION_PER_PATIENT_SQL,
    "scd2_init_patients": SCD2_INIT_PATIENTS_SQL,
    "detect_patient_changes": DETECT_PATIENT_CHANGES_SQL,
    "scd2_apply_patients": SCD2_APPLY_PATIENTS_SQL,
    "build_department_dim": BUILD_DEPARTMENT_DIM_SQL,
    "build_stay_fact": BUILD_STAY_FACT_SQL,
    "admission_history_fact": ADMISSION_HISTORY_FACT_SQL,
    "messages_to_overstays": MESSAGES_TO_OVERSTAYS_SQL,
    "patient_record_hashes": PATIENT_RECORD_HASHES_SQL,
    "bed_occupancy": BED_OCCUPANCY_SQL,
    "bed_turnover_rate": BED_TURNOVER_RATE_SQL,
    "patient_demographics": PATIENT_DEMOGRAPHICS_SQL,
    "avg_treatment_duration": AVG_TREATMENT_DURATION_SQL,
    "treatment_duration_summary": TREATMENT_DURATION_SUMMARY_SQL,
    "patient_volume_trend": PATIENT_VOLUME_TREND_SQL,
    "department_inflow": DEPARTMENT_INFLOW_SQL,
    "overstay_patients": OVERSTAY_PATIENTS_SQL,
    "overstay_stays": OVERSTAY_STAYS_SQL,
    "stay_report_wide": STAY_REPORT_WIDE_SQL,
    "bed_occupancy_by_hospital": BED_OCCUPANCY_BY_HOSPITAL_SQL,
    "los_histogram": LOS_HISTOGRAM_SQL,
    "los_percentiles_exact": LOS_PERCENTILES_EXACT_SQL,
    "gold_row_counts": GOLD_ROW_COUNTS_SQL,
    "gold_integrity_report": GOLD_INTEGRITY_REPORT_SQL,
    "patient_as_of_lookup": PATIENT_AS_OF_LOOKUP_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "resent_payload_report": RESENT_PAYLOAD_REPORT_SQL,
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "data_quality_daily": DATA_QUALITY_DAILY_SQL,
    "department_spelling_variants": DEPARTMENT_SPELLING_VARIANTS_SQL,
    "patient_attribute_conflicts": PATIENT_ATTRIBUTE_CONFLICTS_SQL,
    "unknown_department_pairs": UNKNOWN_DEPARTMENT_PAIRS_SQL,
    "stays_with_patient_at_admission": STAYS_WITH_PATIENT_AT_ADMISSION_SQL,
    "department_dim_changes": DEPARTMENT_DIM_CHANGES_SQL,
    "admissions_by_day_department": ADMISSIONS_BY_DAY_DEPARTMENT_SQL,
    "busiest_beds_top_k": BUSIEST_BEDS_TOP_K_SQL,
    "census_by_hospital_department": CENSUS_BY_HOSPITAL_DEPARTMENT_SQL,
    "readmissions_30d": READMISSIONS_30D_SQL,
    "bed_conflicts": BED_CONFLICTS_SQL,
    "bed_turnaround_hours": BED_TURNAROUND_HOURS_SQL,
    "hourly_census_timeline": HOURLY_CENSUS_TIMELINE_SQL,
}
