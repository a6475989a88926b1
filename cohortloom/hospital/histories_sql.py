"""DuckDB reference queries for :mod:`cohortloom.hospital.histories`."""

from cohortloom.hospital import tables_sql as sql

_CREATININE = "(SELECT * FROM lab_results WHERE bepalingcode = 'RKRE;BL')"


def _asof_join_at_admission(table: str, value: str, name: str) -> str:
    return f"""ASOF LEFT JOIN (
        SELECT pseudo_id, recorded_at, min({value}) AS {name} FROM {table}
        WHERE NOT isnan({value}) AND recorded_at IS NOT NULL GROUP BY 1, 2
    ) {name}_rows ON a.pseudo_id = {name}_rows.pseudo_id AND a.opnamedatum >= {name}_rows.recorded_at"""


FEATURES_AT_ADMISSION = f"""
SELECT a.pseudo_id, opnamedatum, bmi, systolischebloeddrukwaarde, creatinine,
       CASE WHEN noted_at <= opnamedatum THEN 1 ELSE 0 END AS diabetes
FROM (
    SELECT DISTINCT pseudo_id, opnamedatum FROM {sql.DATED_ADMISSIONS}
    WHERE pseudo_id IS NOT NULL AND opnamedatum IS NOT NULL
) a
{_asof_join_at_admission("bmi_readings", "bmi", "bmi")}
{_asof_join_at_admission("bp_readings", "systolischebloeddrukwaarde", "systolischebloeddrukwaarde")}
{_asof_join_at_admission(_CREATININE, "uitslagnumeriek", "creatinine")}
LEFT JOIN (
    SELECT pseudo_id, min(recorded_at) AS noted_at FROM diagnoses WHERE {sql.diagnosis_contains("diabetes")} GROUP BY 1
) d ON a.pseudo_id = d.pseudo_id
"""


def _rolling_min_creatinine(hours: int) -> str:
    return f"""min(creatinine) OVER (
        PARTITION BY pseudo_id ORDER BY recorded_at
        RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )"""


KIDNEY_INJURY_SCREEN = f"""
SELECT *, {_rolling_min_creatinine(48)} AS low_48h, {_rolling_min_creatinine(168)} AS low_7d,
       CASE WHEN creatinine >= low_48h + 26.5 OR creatinine >= 1.5 * low_7d THEN 1
            WHEN coalesce(low_48h, low_7d) IS NOT NULL THEN 0 END AS injury
FROM (
    SELECT DISTINCT result_id, pseudo_id, recorded_at, uitslagnumeriek AS creatinine FROM {_CREATININE}
    WHERE pseudo_id IS NOT NULL AND recorded_at IS NOT NULL AND uitslagnumeriek BETWEEN 10 AND 2000
)
"""

LAB_TRENDS = """
SELECT pseudo_id, bepalingcode, count(DISTINCT result_id) AS n_results,
       first(uitslagnumeriek ORDER BY recorded_at, result_id) AS first_result,
       last(uitslagnumeriek ORDER BY recorded_at, result_id) AS last_result,
       last_result - first_result AS change,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) // 1000000 AS span_seconds
FROM lab_results
WHERE pseudo_id IS NOT NULL AND bepalingcode IS NOT NULL AND recorded_at IS NOT NULL AND isfinite(uitslagnumeriek)
GROUP BY 1, 2
"""

PATIENT_YEARS = f"""
SELECT pseudo_id, year(recorded_at)::INT AS year, avg(value) FILTER (kind = 'bmi') AS mean_bmi,
       avg(value) FILTER (kind = 'systolic') AS mean_systolic, avg(value) FILTER (kind = 'lab') AS mean_creatinine
FROM (
    SELECT pseudo_id, recorded_at, 'bmi' AS kind, bmi AS value FROM bmi_readings
    UNION ALL SELECT pseudo_id, recorded_at, 'systolic', systolischebloeddrukwaarde FROM bp_readings
    UNION ALL SELECT pseudo_id, recorded_at, 'lab', uitslagnumeriek FROM {_CREATININE}
)
WHERE pseudo_id IS NOT NULL AND recorded_at IS NOT NULL AND isfinite(value) GROUP BY 1, 2
"""

CREATININE_AROUND_ACE_START = f"""
SELECT pseudo_id, started_at,
       max(recorded_at) FILTER (recorded_at <= started_at) AS before_at,
       last(uitslagnumeriek ORDER BY recorded_at, result_id) FILTER (recorded_at <= started_at) AS before_value,
       min(recorded_at) FILTER (recorded_at > started_at) AS after_at,
       first(uitslagnumeriek ORDER BY recorded_at, result_id) FILTER (recorded_at > started_at) AS after_value,
       after_value - before_value AS change
FROM (
    SELECT pseudo_id, min(recorded_at) AS started_at FROM medications
    WHERE pseudo_id IS NOT NULL AND recorded_at IS NOT NULL AND {sql.IS_ACE} GROUP BY 1
)
LEFT JOIN (SELECT * FROM {_CREATININE} WHERE isfinite(uitslagnumeriek)) USING (pseudo_id)
GROUP BY 1, 2
"""

MEDICATION_EPISODES = f"""
WITH doses AS (
    SELECT DISTINCT pseudo_id, recorded_at,
           CASE WHEN {sql.IS_ACE} THEN 'ace' WHEN {sql.IS_BETA} THEN 'beta' END AS drug_class
    FROM medications WHERE pseudo_id IS NOT NULL AND recorded_at IS NOT NULL AND drug_class IS NOT NULL
), gaps AS (
    SELECT *, recorded_at > INTERVAL 720 HOUR
              + lag(recorded_at) OVER (PARTITION BY pseudo_id, drug_class ORDER BY recorded_at) AS opens
    FROM doses
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pseudo_id, drug_class ORDER BY recorded_at) AS episode
    FROM gaps
)
SELECT pseudo_id, drug_class, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_doses
FROM numbered GROUP BY pseudo_id, drug_class, episode
"""
