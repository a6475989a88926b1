"""DuckDB SQL equivalents of the queries in :mod:`cohortloom.hospital.summaries`."""

from collections.abc import Callable

from cohortloom.hospital import tables_sql as sql


def _lab_panel_query(agg_expr: Callable[[str], str]) -> str:
    return f"""
    SELECT pseudo_id, {agg_expr("RKRE;BL")} AS creatinine, {agg_expr("XGLU;BL")} AS glucose,
           {agg_expr("XKAL;BL")} AS potassium, {agg_expr("XOUD;BL")} AS retired_test
    FROM lab_results
    WHERE pseudo_id IS NOT NULL AND bepalingcode IN ('RKRE;BL', 'XGLU;BL', 'XKAL;BL', 'XOUD;BL') GROUP BY 1
    """


def _aggregate_lab_results(agg_func: str, code: str) -> str:
    return f"{agg_func}({sql.nan_to_null('uitslagnumeriek')}) FILTER (bepalingcode = '{code}')"


def _first_non_null(value: str) -> str:
    return f"first({value} ORDER BY patientcontactid NULLS LAST, {value}) FILTER (NOT isnan({value}))"


FIRST_PRESSURE_READINGS = f"""
SELECT * FROM (
    SELECT * REPLACE ({sql.nan_to_null("systolischebloeddrukwaarde")} AS systolischebloeddrukwaarde,
                      {sql.nan_to_null("diastolischebloeddrukwaarde")} AS diastolischebloeddrukwaarde)
    FROM bp_readings
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY pseudo_id
    ORDER BY patientcontactid NULLS LAST, systolischebloeddrukwaarde NULLS LAST,
             diastolischebloeddrukwaarde NULLS LAST, recorded_at NULLS LAST, loaded_at NULLS LAST
)
"""

FIRST_ADMISSIONS = f"""
SELECT pseudo_id, opnamedatum, specialisme FROM {sql.DATED_ADMISSIONS}
QUALIFY row_number() OVER (PARTITION BY pseudo_id ORDER BY opnamedatum NULLS LAST, specialisme NULLS LAST) = 1
"""

SMOKING_FLAGS = """
SELECT pseudo_id,
       max(CASE WHEN ishuidigeroker = 'Ja' THEN 1
                WHEN ishuidigeroker IS NULL OR ishuidigeroker IN ('Nee', 'N.b.', 'missing') THEN 0
           END) AS ishuidigeroker
FROM smoking_records WHERE pseudo_id IS NOT NULL GROUP BY 1
"""

CONDITION_FLAGS = f"""
SELECT pseudo_id, {sql.any_flag(sql.diagnosis_contains("diabetes"))} AS diabetes,
       {sql.any_flag(sql.diagnosis_contains("hypertensie"))} AS hypertensie, {sql.any_flag(sql.diagnosis_contains("hartfalen"))} AS hartfalen,
       {sql.any_flag(sql.diagnosis_contains("copd"))} AS copd, {sql.any_flag(sql.diagnosis_contains("nierinsufficiëntie"))} AS nierinsufficientie,
       {sql.any_flag(sql.diagnosis_contains("c.v.a."))} AS cva
FROM diagnoses WHERE pseudo_id IS NOT NULL GROUP BY 1
"""

MEDICATION_FLAGS = f"SELECT * FROM {sql.DRUG_FLAGS} WHERE pseudo_id IS NOT NULL"

FIRST_KNOWN_PRESSURES = f"""
SELECT pseudo_id, {_first_non_null("systolischebloeddrukwaarde")} AS first_systolic,
       {_first_non_null("diastolischebloeddrukwaarde")} AS first_diastolic
FROM bp_readings WHERE pseudo_id IS NOT NULL GROUP BY 1
HAVING first_systolic IS NOT NULL OR first_diastolic IS NOT NULL
"""

CREATININE_FROM_ANY_SOURCE = f"""
SELECT pseudo_id, coalesce(lab, bedside) AS creatinine,
       CASE WHEN lab IS NOT NULL THEN 'lab' WHEN bedside IS NOT NULL THEN 'bedside' END AS source
FROM patients
LEFT JOIN (SELECT pseudo_id, {sql.lab_value("RKRE;BL")} AS lab FROM lab_results GROUP BY 1) USING (pseudo_id)
LEFT JOIN (SELECT pseudo_id, {sql.last_reading(201)} AS bedside FROM observations GROUP BY 1) USING (pseudo_id)
"""

HIGH_RESULT_FLAGS = f"""
SELECT pseudo_id, bepalingcode,
       {sql.any_flag(sql.nan_to_null("uitslagnumeriek") + " > " + sql.nan_to_null("normal_high"))} AS ever_high
FROM lab_results JOIN lab_codes USING (bepalingcode) WHERE pseudo_id IS NOT NULL GROUP BY 1, 2
"""

FIRST_USABLE_READINGS = """
SELECT pseudo_id, item_code, arg_min(reading, observation_id) FILTER (isfinite(reading)) AS reading
FROM observations WHERE pseudo_id IS NOT NULL AND item_code IS NOT NULL GROUP BY 1, 2
"""

BASELINE_LABS = _lab_panel_query(lambda code: sql.lab_value(code, "arg_min"))
LATEST_LABS = _lab_panel_query(sql.lab_value)
LAB_COUNTS = _lab_panel_query(lambda code: _aggregate_lab_results("count", code))

LAB_TOTALS = f"""
SELECT pseudo_id,
       {_aggregate_lab_results("avg", "RKRE;BL")} AS creatinine_mean, {_aggregate_lab_results("sum", "RKRE;BL")} AS creatinine_sum,
       {_aggregate_lab_results("avg", "XGLU;BL")} AS glucose_mean, {_aggregate_lab_results("sum", "XGLU;BL")} AS glucose_sum
FROM lab_results WHERE pseudo_id IS NOT NULL AND bepalingcode IN ('RKRE;BL', 'XGLU;BL') GROUP BY 1
"""

BEDSIDE_VITALS = f"""
SELECT pseudo_id, {sql.last_reading(7)} AS weight, {sql.last_reading(101)} AS heart_rate,
       {sql.last_reading(102)} AS temperature, {sql.last_reading(103)} AS saturation,
       {sql.last_reading(999)} AS unused_item
FROM observations WHERE pseudo_id IS NOT NULL AND item_code IN (7, 101, 102, 103, 999) GROUP BY 1
"""

LAB_MATRIX = """
SELECT pseudo_id, bepalingcode, arg_max(uitslagnumeriek, result_id) AS value
FROM lab_results JOIN lab_codes USING (bepalingcode)
WHERE pseudo_id IS NOT NULL AND NOT isnan(uitslagnumeriek) GROUP BY 1, 2
"""
