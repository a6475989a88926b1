"""DuckDB reference queries that compute exact results for :mod:`cohortloom.hospital.audits`."""

from cohortloom.hospital import tables_sql as sql
from cohortloom.hospital.builds_sql import CARDIOVASCULAR_TABLE, FEATURES
from cohortloom.hospital.tables import FEATURE_SOURCES

_MEASURED_COLUMNS = {
    "bmi_readings": ["bmi"],
    "bp_readings": ["systolischebloeddrukwaarde", "diastolischebloeddrukwaarde"],
    "lab_results": ["uitslagnumeriek"],
    "observations": ["reading"],
}


def _source_quality_query(table: str) -> str:
    replacements = ", ".join(
        f"{sql.nan_to_null(name)} AS {name}"
        for name in _MEASURED_COLUMNS.get(table, [])
    )
    select_distinct = (
        f"SELECT DISTINCT * REPLACE ({replacements})"
        if replacements
        else "SELECT DISTINCT *"
    )
    return f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(*) - count(pseudo_id) AS null_key_rows,
           count(pseudo_id) FILTER (pseudo_id NOT IN (SELECT pseudo_id FROM patients)) AS orphan_rows,
           count(*) - (SELECT count(*) FROM ({select_distinct} FROM {table})) AS repeated_rows,
           (SELECT count(*) FROM patients SEMI JOIN {table} other USING (pseudo_id)) AS patients_covered
    FROM {table}
    """


def _unmapped_values_query(table: str, name: str, known_values_sql: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS n_rows, count(DISTINCT pseudo_id) AS n_patients
    FROM {table} WHERE {name} IS NOT NULL AND {name} NOT IN ({known_values_sql}) GROUP BY 2
    """


def _feature_profile_query(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, count(*) - count(value) AS n_null, count(usable) AS n_finite, min(usable) AS min_value,
           max(usable) AS max_value, avg(usable) AS mean, stddev_samp(usable) AS stddev
    FROM (SELECT "{name}"::DOUBLE AS value, CASE WHEN isfinite(value) THEN value END AS usable FROM cohort)
    """


REPEATED_PATIENT_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, pseudo_id, count(*) AS n_rows
    FROM {table} WHERE pseudo_id IS NOT NULL GROUP BY 2 HAVING n_rows > 1"""
    for table in FEATURE_SOURCES
)

SHARED_CONTACTS = """
SELECT patientcontactid, count(DISTINCT pseudo_id) AS n_patients
FROM (SELECT * FROM bmi_readings UNION ALL BY NAME SELECT * FROM bp_readings)
WHERE patientcontactid IS NOT NULL GROUP BY 1 HAVING n_patients > 1
"""

CROWDED_LAB_CELLS = f"""
SELECT bepalingcode, count(*) AS n_cells, count(*) FILTER (size >= 3) AS n_repeated
FROM (
    SELECT bepalingcode, count({sql.nan_to_null("uitslagnumeriek")}) AS size FROM lab_results
    WHERE pseudo_id IS NOT NULL AND bepalingcode IS NOT NULL GROUP BY pseudo_id, bepalingcode
)
GROUP BY 1
"""

SOURCE_QUALITY = " UNION ALL ".join(
    map(_source_quality_query, [*FEATURE_SOURCES, "observations"])
)

UNMAPPED_VALUES = " UNION ALL ".join(
    [
        _unmapped_values_query("patients", "geslacht", "'Man', 'Vrouw'"),
        _unmapped_values_query(
            "smoking_records", "ishuidigeroker", "'Ja', 'Nee', 'N.b.', 'missing'"
        ),
        _unmapped_values_query(
            "lab_results", "bepalingcode", "SELECT bepalingcode FROM lab_codes"
        ),
    ]
)

COHORT_ATTRITION = f"""
SELECT outcome, count(pseudo_id) AS n_patients
FROM unnest(['no_bmi_record', 'first_bmi_missing', 'no_bp_record', 'first_bp_missing', 'kept']) outcomes(outcome)
LEFT JOIN (
    SELECT p.pseudo_id,
           CASE WHEN b.pseudo_id IS NULL THEN 'no_bmi_record' WHEN bmi IS NULL THEN 'first_bmi_missing'
                WHEN s.pseudo_id IS NULL THEN 'no_bp_record'
                WHEN systolischebloeddrukwaarde IS NULL THEN 'first_bp_missing' ELSE 'kept' END AS outcome
    FROM patients p
    LEFT JOIN {sql.FIRST_BMI} b ON p.pseudo_id = b.pseudo_id
    LEFT JOIN {sql.FIRST_SYSTOLIC} s ON p.pseudo_id = s.pseudo_id
) USING (outcome)
GROUP BY 1
"""

FEATURE_PROFILE = f"WITH cohort AS ({CARDIOVASCULAR_TABLE}) " + " UNION ALL ".join(
    map(_feature_profile_query, FEATURES)
)

CODED_EVENTS = """
SELECT 'lab_results' AS source, pseudo_id, recorded_at, bepalingcode AS code FROM lab_results
UNION ALL SELECT 'medications', pseudo_id, recorded_at, atcklassecode FROM medications
UNION ALL SELECT 'observations', pseudo_id, recorded_at, item_code::VARCHAR FROM observations
"""

HEAVY_PATIENTS = """
SELECT pseudo_id, count(*) AS approx_rows FROM lab_results WHERE pseudo_id IS NOT NULL GROUP BY 1
HAVING approx_rows * 500 >= (SELECT count(pseudo_id) FROM lab_results)
"""
