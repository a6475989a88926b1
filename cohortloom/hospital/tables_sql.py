"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Each export is queried as a view with the same name."""

IS_ACE = (
    "regexp_full_match(atcklassecode, "
    "'C09(AA(0[1-9]|1[0-6])|BA(0[1-9]|1[0-5])|BB(0[2-9]|1[0-2])|BX0[1-5])')"
)
IS_BETA = "regexp_full_match(atcklassecode, 'C07A(A05|B02|B03|B07|B12|G02)')"
SEX = "CASE geslacht WHEN 'Man' THEN 0 WHEN 'Vrouw' THEN 1 END"


def nan_to_null(name: str) -> str:
    """Build an expression that converts NaN to null in a double column."""
    return f"CASE WHEN NOT isnan({name}) THEN {name} END"


def parse_timestamp(name: str) -> str:
    """Build an expression that parses an ISO date with an optional time. Any other string yields null."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') AND {name} >= '0001' THEN try_cast({name} AS TIMESTAMP) END"


def any_flag(condition: str) -> str:
    """Build an aggregate that returns 1 if any row satisfies the condition, else 0."""
    return f"max(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def diagnosis_contains(term: str) -> str:
    return f"contains(lower(diagnoseomschrijving), '{term}')"


def lab_value(code: str, pick: str = "arg_max") -> str:
    """Build an aggregate for the last non-missing result of a lab test, or the first if ``pick`` is ``arg_min``."""
    return f"{pick}(uitslagnumeriek, result_id) FILTER (bepalingcode = '{code}' AND NOT isnan(uitslagnumeriek))"


def last_reading(item_code: int) -> str:
    return f"arg_max(reading, observation_id) FILTER (item_code = {item_code} AND NOT isnan(reading))"


def first_by_contact(table: str, value: str) -> str:
    """Build a subquery for each patient's first contact id and value, ordered by contact id and then value."""
    return f"""(
        SELECT * FROM (SELECT pseudo_id, patientcontactid, {nan_to_null(value)} AS {value} FROM {table})
        QUALIFY row_number() OVER (PARTITION BY pseudo_id ORDER BY patientcontactid NULLS LAST, {value} NULLS LAST) = 1
    )"""


DATED_PATIENTS = f"(SELECT * REPLACE ({parse_timestamp('overlijdensdatum')} AS overlijdensdatum) FROM patients)"
DATED_ADMISSIONS = f"""(
    SELECT * REPLACE ({parse_timestamp("opnamedatum")} AS opnamedatum, {parse_timestamp("ontslagdatum")} AS ontslagdatum)
    FROM admissions
)"""
FIRST_ADMISSION = f"(SELECT pseudo_id, min(opnamedatum) AS opnamedatum FROM {DATED_ADMISSIONS} GROUP BY 1)"
FIRST_BMI = first_by_contact("bmi_readings", "bmi")
FIRST_SYSTOLIC = first_by_contact("bp_readings", "systolischebloeddrukwaarde")
SMOKERS = "(SELECT DISTINCT pseudo_id, 1 AS smoker FROM smoking_records WHERE ishuidigeroker = 'Ja')"
DIABETICS = f"(SELECT DISTINCT pseudo_id, 1 AS diabetic FROM diagnoses WHERE {diagnosis_contains('diabetes')})"
DRUG_FLAGS = f"(SELECT pseudo_id, {any_flag(IS_ACE)} AS ace, {any_flag(IS_BETA)} AS beta FROM medications GROUP BY 1)"
