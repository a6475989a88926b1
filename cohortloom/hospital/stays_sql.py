"""DuckDB reference queries for :mod:`cohortloom.hospital.stays`."""

from cohortloom.hospital import tables_sql as sql

HOSPITAL_STAYS = f"""
WITH registrations AS (
    SELECT pseudo_id, {sql.parse_timestamp("opnamedatum")} AS came,
           {sql.parse_timestamp("ontslagdatum")} + to_seconds(if(length(ontslagdatum) = 10, 86399, 0)) AS written,
           CASE WHEN written >= came THEN written END AS went
    FROM (SELECT DISTINCT pseudo_id, opnamedatum, ontslagdatum, specialisme FROM admissions)
    WHERE pseudo_id IS NOT NULL AND came IS NOT NULL
), openings AS (
    SELECT DISTINCT pseudo_id, came AS admitted_at FROM registrations r
    WHERE NOT EXISTS (FROM registrations e WHERE e.pseudo_id = r.pseudo_id AND e.came < r.came AND e.went >= r.came)
)
SELECT r.pseudo_id, admitted_at, max(went) AS discharged_at, count(*) AS n_registrations
FROM registrations r ASOF JOIN openings o ON r.pseudo_id = o.pseudo_id AND r.came >= o.admitted_at
GROUP BY 1, 2
"""

READMISSIONS = f"""
SELECT pseudo_id, admitted_at, discharged_at,
       lead(admitted_at) OVER (PARTITION BY pseudo_id ORDER BY admitted_at) AS next_admission,
       CASE WHEN next_admission <= discharged_at + INTERVAL 720 HOUR THEN 1
            WHEN discharged_at + INTERVAL 720 HOUR <= max(admitted_at) OVER () THEN 0 END AS readmitted
FROM ({HOSPITAL_STAYS})
"""

_IN_STAY = (
    "r.pseudo_id = d.pseudo_id AND recorded_at BETWEEN admitted_at AND discharged_at"
)


def _latest(table: str, value: str, condition: str = "true") -> str:
    return f"""(
        SELECT first({value} ORDER BY recorded_at DESC, {value}) FROM {table} r
        WHERE {_IN_STAY} AND recorded_at::DATE <= day AND isfinite({value}) AND {condition}
    )"""


STAY_COURSES = f"""
SELECT pseudo_id, admitted_at, day,
       {_latest("bp_readings", "systolischebloeddrukwaarde")} AS systolic,
       {_latest("lab_results", "uitslagnumeriek", "bepalingcode = 'RKRE;BL'")} AS creatinine,
       {_latest("observations", "reading", "item_code = 101")} AS heart_rate,
       (SELECT count(DISTINCT atcklassecode) FROM medications r
        WHERE {_IN_STAY} AND recorded_at::DATE = day AND atcklassecode NOT IN ('', 'NA')) AS n_drugs
FROM (
    SELECT *, unnest(generate_series(admitted_at::DATE, discharged_at::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM ({HOSPITAL_STAYS})
) d
"""
