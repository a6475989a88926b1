"""DuckDB reference queries for :mod:`cohortloom.hospital.records`."""

from cohortloom.hospital import tables_sql as sql

PATIENTS_IN_ENGLISH = """
SELECT pseudo_id, geboortejaar AS birth_year, geboortemaand AS birth_month, geslacht AS sex,
       overlijdensdatum AS date_of_death
FROM patients
"""

PANEL_RESULTS = f"""
SELECT pseudo_id, bepalingcode, {sql.nan_to_null("uitslagnumeriek")} AS uitslagnumeriek, result_id
FROM lab_results WHERE bepalingcode IN ('RKRE;BL', 'XGLU;BL', 'XKAL;BL', 'XOUD;BL')
"""

FLAGGED_DIAGNOSES = f"""
SELECT pseudo_id, diagnoseomschrijving, recorded_at, ({sql.diagnosis_contains("diabetes")} IS TRUE)::INT AS diabetes
FROM diagnoses
"""

FLAGGED_DOSES = f"""
SELECT pseudo_id, atcklassecode, recorded_at, ({sql.IS_ACE} IS TRUE)::INT AS ace, ({sql.IS_BETA} IS TRUE)::INT AS beta
FROM medications
"""

ADMISSION_DATES = rf"""
SELECT pseudo_id, raw, {sql.parse_timestamp("iso")} AS opnamedatum,
       CASE WHEN opnamedatum IS NOT NULL THEN 'parsed' WHEN iso <> '' THEN 'bad' ELSE 'missing' END AS status
FROM (
    SELECT pseudo_id, opnamedatum AS raw,
           regexp_replace(trim(opnamedatum, ' '), '^(\d\d)-(\d\d)-(\d\d\d\d)$', '\3-\2-\1') AS iso
    FROM admissions
)
"""

LENGTHS_OF_STAY = f"""
SELECT pseudo_id, opnamedatum, ontslagdatum, date_diff('second', opnamedatum, ontslagdatum) AS stay_seconds,
       (year(ontslagdatum) - year(opnamedatum))::INT AS stay_years
FROM {sql.DATED_ADMISSIONS}
"""

LABELLED_DOSES = """
SELECT pseudo_id, coalesce(nullif(atcklassecode, 'NA'), 'missing') AS atcklassecode,
       CASE toedieningsroute WHEN 'NA' THEN 'missing' ELSE toedieningsroute END AS toedieningsroute, recorded_at
FROM medications
"""

COMPLETE_PRESSURE_READINGS = """
SELECT * FROM bp_readings
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(systolischebloeddrukwaarde) AND NOT isnan(diastolischebloeddrukwaarde)
"""

FILLED_DEMOGRAPHICS = """
SELECT pseudo_id, geboortejaar, coalesce(geboortemaand::DOUBLE, 6.5) AS geboortemaand,
       coalesce(geslacht, 'missing') AS geslacht
FROM patients
"""

NAMED_LAB_RESULTS = f"""
SELECT result_id, pseudo_id, test_name, {sql.nan_to_null("uitslagnumeriek")} AS uitslagnumeriek
FROM lab_results LEFT JOIN lab_codes USING (bepalingcode)
"""

DERIVED_PRESSURES = """
SELECT pseudo_id, patientcontactid, systolischebloeddrukwaarde - diastolischebloeddrukwaarde AS pulse_pressure,
       diastolischebloeddrukwaarde + pulse_pressure / 3 AS mean_pressure
FROM bp_readings WHERE NOT isnan(mean_pressure)
"""

READINGS_BY_CONTACT = f"""
SELECT b.pseudo_id, patientcontactid, {sql.nan_to_null("bmi")} AS bmi,
       {sql.nan_to_null("systolischebloeddrukwaarde")} AS systolischebloeddrukwaarde
FROM bmi_readings b LEFT JOIN bp_readings USING (patientcontactid)
"""

LAB_RESULTS_IN_TIME_ORDER = """
SELECT row_number() OVER (ORDER BY recorded_at NULLS LAST, result_id) AS position,
       result_id, pseudo_id, bepalingcode, recorded_at
FROM lab_results
"""

LAB_RESULTS_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY pseudo_id NULLS LAST, result_id))::INT AS position,
       pseudo_id, result_id, bepalingcode, {sql.nan_to_null("uitslagnumeriek")} AS uitslagnumeriek
FROM lab_results QUALIFY position <= 20
"""

EXPORTED_DOSES = "SELECT * FROM medications"
