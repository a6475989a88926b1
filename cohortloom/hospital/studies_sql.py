"""DuckDB reference queries for the :mod:`cohortloom.hospital.studies` analyses that have exact results."""

from cohortloom.hospital import tables_sql as sql
from cohortloom.hospital.builds_sql import CARDIOVASCULAR_TABLE

BASELINE_CHARACTERISTICS = f"""
SELECT coalesce(['neither', 'ace_only', 'beta_only', 'both'][1 + ace + 2 * beta], 'no_record') AS treatment,
       count(*) AS n_patients, avg(geslacht) AS share_female, avg(ishuidigeroker) AS share_smoker,
       avg(diabetes) AS share_diabetes, median(ageatopname::DOUBLE) AS median_age,
       median(bmi) FILTER (isfinite(bmi)) AS median_bmi,
       median(systolischebloeddrukwaarde) FILTER (isfinite(systolischebloeddrukwaarde)) AS median_systolic,
       median(creatinine) FILTER (isfinite(creatinine)) AS median_creatinine
FROM ({CARDIOVASCULAR_TABLE}) GROUP BY 1
"""

SURVIVAL_CURVES = f"""
WITH followed AS (
    SELECT coalesce(diabetic, 0) AS diabetes, overlijdensdatum IS NOT NULL AS died,
           floor(date_diff('second', opnamedatum, coalesce(overlijdensdatum, '2025-01-01')) / 86400)::INT AS day
    FROM {sql.DATED_PATIENTS}
    JOIN {sql.FIRST_ADMISSION} USING (pseudo_id)
    LEFT JOIN {sql.DIABETICS} USING (pseudo_id)
    WHERE day >= 0
), days AS (
    SELECT DISTINCT diabetes, day, count(*) OVER (PARTITION BY diabetes ORDER BY day DESC) AS at_risk,
           count(*) FILTER (died) OVER (PARTITION BY diabetes, day) AS deaths
    FROM followed
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY diabetes ORDER BY day) AS survival
FROM days WHERE deaths > 0
"""

MATCHED_CONTROLS = f"""
WITH people AS (
    SELECT *, systolischebloeddrukwaarde AS systolic FROM ({CARDIOVASCULAR_TABLE})
    WHERE geslacht IS NOT NULL AND ageatopname IS NOT NULL AND isfinite(systolic)
)
SELECT t.pseudo_id, c.pseudo_id AS control_id, abs(t.systolic - c.systolic) AS systolic_gap
FROM (SELECT * FROM people WHERE ace = 1) t
LEFT JOIN (SELECT * FROM people WHERE ace = 0) c USING (geslacht, ageatopname, diabetes)
QUALIFY row_number() OVER (PARTITION BY t.pseudo_id ORDER BY systolic_gap, control_id) = 1
"""
