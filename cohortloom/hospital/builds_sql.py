"""DuckDB reference queries for :mod:`cohortloom.hospital.builds`."""

from cohortloom.hospital import tables_sql as sql
from cohortloom.hospital.tables import RECORD_TABLES

FEATURES = "geslacht ageatopname ishuidigeroker bmi diabetes systolischebloeddrukwaarde ace time beta creatinine".split()

COHORT_WITH_DATES = f"""
SELECT pseudo_id, {sql.SEX} AS geslacht, (year(opnamedatum) - geboortejaar)::INT AS ageatopname,
       coalesce(smoker, 0) AS ishuidigeroker, bmi, coalesce(diabetic, 0) AS diabetes, systolischebloeddrukwaarde,
       ace, date_diff('second', opnamedatum, overlijdensdatum) AS "time", beta, creatinine,
       opnamedatum, overlijdensdatum
FROM {sql.DATED_PATIENTS}
LEFT JOIN {sql.FIRST_ADMISSION} USING (pseudo_id)
LEFT JOIN {sql.SMOKERS} USING (pseudo_id)
LEFT JOIN {sql.FIRST_BMI} USING (pseudo_id)
LEFT JOIN {sql.FIRST_SYSTOLIC} USING (pseudo_id)
LEFT JOIN {sql.DIABETICS} USING (pseudo_id)
LEFT JOIN {sql.DRUG_FLAGS} USING (pseudo_id)
LEFT JOIN (SELECT pseudo_id, {sql.lab_value("RKRE;BL")} AS creatinine FROM lab_results GROUP BY 1) USING (pseudo_id)
WHERE bmi IS NOT NULL AND systolischebloeddrukwaarde IS NOT NULL
"""

CARDIOVASCULAR_TABLE = (
    f"SELECT * EXCLUDE (opnamedatum, overlijdensdatum) FROM ({COHORT_WITH_DATES})"
)

WITH_BEDSIDE_FEATURES = f"""
SELECT * FROM ({CARDIOVASCULAR_TABLE})
LEFT JOIN (
    SELECT pseudo_id, {sql.last_reading(101)} AS heart_rate, {sql.last_reading(7)} AS weight
    FROM observations GROUP BY 1
) USING (pseudo_id)
"""

MERGED_SOURCES = f"""
SELECT pseudo_id, geboortejaar, geslacht, overlijdensdatum, opnamedatum, b.patientcontactid, bmi,
       s.patientcontactid AS bp_readings__patientcontactid, systolischebloeddrukwaarde
FROM {sql.DATED_PATIENTS}
LEFT JOIN {sql.FIRST_ADMISSION} USING (pseudo_id)
LEFT JOIN {sql.FIRST_BMI} b USING (pseudo_id)
LEFT JOIN {sql.FIRST_SYSTOLIC} s USING (pseudo_id)
"""

RENAL_STUDY_TABLE = f"""
SELECT pseudo_id, creatinine, potassium, glucose, {sql.SEX} AS geslacht,
       (year(opnamedatum) - geboortejaar)::INT AS ageatopname, nierinsuffici, coalesce(ace, 0) AS ace
FROM (
    SELECT pseudo_id, {sql.lab_value("RKRE;BL")} AS creatinine, {sql.lab_value("XKAL;BL")} AS potassium,
           {sql.lab_value("XGLU;BL")} AS glucose
    FROM lab_results WHERE pseudo_id IS NOT NULL GROUP BY 1
)
LEFT JOIN patients USING (pseudo_id)
LEFT JOIN {sql.FIRST_ADMISSION} USING (pseudo_id)
LEFT JOIN (
    SELECT pseudo_id, {sql.any_flag(sql.diagnosis_contains("nierinsuffici"))} AS nierinsuffici FROM diagnoses GROUP BY 1
) USING (pseudo_id)
LEFT JOIN {sql.DRUG_FLAGS} USING (pseudo_id)
WHERE creatinine IS NOT NULL
"""

ADMISSION_LEVEL_TABLE = f"""
SELECT pseudo_id, opnamedatum, (year(opnamedatum) - geboortejaar)::INT AS ageatopname,
       date_diff('second', opnamedatum, overlijdensdatum) AS "time", {sql.SEX} AS geslacht,
       coalesce(smoker, 0) AS ishuidigeroker
FROM {sql.DATED_PATIENTS}
LEFT JOIN {sql.DATED_ADMISSIONS} USING (pseudo_id)
LEFT JOIN {sql.SMOKERS} USING (pseudo_id)
"""

_RECORDS_BEFORE_2024 = ", ".join(
    f"{name} AS (SELECT * FROM {name} WHERE loaded_at IS NULL OR loaded_at < '2024-01-01')"
    for name in RECORD_TABLES
)
_DIFFERING_NAMES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in sorted(FEATURES)
)

CHANGES_SINCE_2024 = f"""
SELECT pseudo_id, change, CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM (
    SELECT coalesce(o.pseudo_id, n.pseudo_id) AS pseudo_id, concat_ws(',', {_DIFFERING_NAMES}) AS differing,
           CASE WHEN o.pseudo_id IS NULL THEN 'insert' WHEN n.pseudo_id IS NULL THEN 'delete'
                ELSE 'update' END AS change
    FROM (WITH {_RECORDS_BEFORE_2024} {CARDIOVASCULAR_TABLE}) o
    FULL JOIN ({CARDIOVASCULAR_TABLE}) n ON o.pseudo_id = n.pseudo_id
)
WHERE change <> 'update' OR differing <> ''
"""

STAGE_COUNTS = f"""
SELECT 'load_patients' AS stage, count(*) AS n_rows, 5 AS n_columns FROM patients
UNION ALL SELECT 'load_admissions', count(pseudo_id), 2 FROM admissions
UNION ALL SELECT 'reduce_admissions', count(DISTINCT pseudo_id), 2 FROM admissions
UNION ALL SELECT 'join_admissions', count(*), 6 FROM patients
UNION ALL SELECT 'load_bmi', count(pseudo_id), 3 FROM bmi_readings
UNION ALL SELECT 'reduce_bmi', count(DISTINCT pseudo_id), 3 FROM bmi_readings
UNION ALL SELECT 'join_bmi', count(*), 8 FROM patients
UNION ALL SELECT 'final', count(bmi), 3 FROM patients JOIN {sql.FIRST_BMI} USING (pseudo_id)
"""

FETCHED_ADMISSIONS = "SELECT * FROM admissions"

CARDIOVASCULAR_DOSES = """
SELECT pseudo_id, atcklassecode, recorded_at, geboortejaar, geslacht
FROM medications JOIN patients USING (pseudo_id) WHERE starts_with(atcklassecode, 'C')
"""
