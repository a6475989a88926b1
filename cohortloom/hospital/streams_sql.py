"""DuckDB reference queries for the :mod:`cohortloom.hospital.streams` tables after all input is processed."""

from cohortloom.hospital import tables_sql as sql

CLEAN_LAB_RESULTS = f"""
SELECT DISTINCT result_id, pseudo_id, bepalingcode, {sql.nan_to_null("uitslagnumeriek")} AS uitslagnumeriek, recorded_at
FROM lab_results WHERE pseudo_id IS NOT NULL AND bepalingcode IS NOT NULL
"""

FIRST_ADMISSIONS = f"SELECT * FROM {sql.FIRST_ADMISSION} WHERE pseudo_id IS NOT NULL"

DAILY_LAB_COUNTS = f"""
SELECT recorded_at::DATE AS day, bepalingcode, count(*) AS n_results,
       count(*) - count({sql.nan_to_null("uitslagnumeriek")}) AS n_missing,
       count(*) FILTER (loaded_at > recorded_at + INTERVAL 48 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM lab_results) WHERE recorded_at IS NOT NULL AND bepalingcode IS NOT NULL GROUP BY 1, 2
"""

CONTACT_VITALS = """
SELECT DISTINCT pseudo_id, patientcontactid, bmi, systolischebloeddrukwaarde
FROM bmi_readings JOIN bp_readings USING (pseudo_id, patientcontactid)
WHERE NOT isnan(bmi) AND NOT isnan(systolischebloeddrukwaarde)
"""
