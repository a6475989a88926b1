"""Small synthetic hospital exports for tests, with far more data quality issues than real exports."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")

EDGE_CASE_KEYS = ["", "NA", " p1", "P1", "p1 ", "007", "7", "é", "￿", "😀", 'a,"b"']
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -1.0, 99999.0]
# Deliberately malformed dates, plus well-formed timestamps in the daylight saving gap and overlap.
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "NA",
        "gisteren",
        "0000-00-00",
        "0000-01-01",
        "2020-02-30",
        "2020-1-5",
        "2020-01-05T10:00:00",
    ),
    *(
        " 2020-01-05",
        "2020-01-05 ",
        "2020-01-05\n",
        "2020-01-05 24:00:00",
        "2020-01-05 10:00:60",
        "31-12-2019",
    ),
    *(
        "30-02-2020",
        "1-2-2020",
        "2020-01-05 10:00",
        "2021-03-28 02:30:00",
        "2021-10-31 02:30:00",
        "1899-12-31",
    ),
    "2031-01-01",
]
DIAGNOSES = [
    *(
        "Diabetes mellitus",
        "geen DIABETES",
        "COPD",
        "c.v.a.",
        "cavia",
        "cXvXaX",
        "NIERINSUFFICIËNTIE",
        "hartfalen",
    ),
    *(
        "nierinsufficiëntie",
        'zegt "gaat wel", hypertensie',
        "a\\",
        '\\"',
        "een\r\ntwee\ndrie\r",
        "\tx ",
        " ",
    ),
    *("#1", '"', "null", "NaN", "NA", "", None, "0", "ruis " * 8000 + "diabetes"),
]
DRUGS = [
    *(
        "C09AA01",
        "C09AA16",
        "C09AA17",
        "C09AA00",
        "C09BB01",
        "C09BB02",
        "C09BX05",
        "c09aa01",
        "C09AA01 ",
        "C09AA011",
    ),
    *("C07AB02", "C07AG02", "C07AB04", "A10BA02", "NA", "", None),
]
LAB_CODES = [
    ("RKRE;BL", "creatinine", "umol/l", 50.0, 100.0),
    ("XGLU;BL", "Creatinine", None, None, None),
    ("XKAL;BL", None, "mmol/l", 3.0, nan),
    ("XOUD;BL", "pseudo_id", "U/l", 1.0, 2.0),
    ("007", "index `a`.b", None, 1.0, inf),
    ("7", "code_5", None, 1.0, 80.0),
    ("rkre;bl", "", None, 1.0, -inf),
]


def write_hospital(output_dir: Path, patients: int, seed: int = 7) -> str:
    """Write all ten tables. In each record table, one patient has about a third of the rows and ~10% are duplicates."""
    rng = random.Random(seed)
    choice = rng.choice
    patient_ids = (
        ([f"p{i}" for i in range(patients)] + EDGE_CASE_KEYS) if patients else []
    )

    def inject_edge_case(
        edge_cases: list, value: object, probability: float = 0.12
    ) -> object:
        return choice(edge_cases) if rng.random() < probability else value

    def random_number(mean: float, stddev: float) -> float | None:
        return inject_edge_case(EDGE_CASE_NUMBERS, float(int(rng.gauss(mean, stddev))))

    def random_timestamp() -> datetime | None:
        timestamp = datetime(2018, 1, 1) + timedelta(
            days=15 * rng.randrange(170), microseconds=choice([0, 0, 0, 1, -1])
        )
        return inject_edge_case(
            [None, datetime(2021, 3, 28, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 5)],
            timestamp,
            0.06,
        )

    def random_date_string() -> str | None:
        timestamp = datetime(2018, 1, 1) + timedelta(
            days=15 * rng.randrange(170), seconds=choice([0, 0, 1, 86399])
        )
        return inject_edge_case(
            EDGE_CASE_DATES,
            timestamp.strftime(choice(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S"])),
            0.2,
        )

    def random_record_times() -> tuple[datetime | None, datetime | None]:
        recorded_at = random_timestamp()
        delay = timedelta(hours=choice([2, 48, 48, 9000]), microseconds=choice([0, 1]))
        return recorded_at, inject_edge_case(
            [None, datetime(2024, 1, 1)], recorded_at and recorded_at + delay, 0.05
        )

    def random_contact_id() -> int | None:
        return inject_edge_case([None, 1, 2], rng.randrange(60), 0.2)

    def write_table(
        name: str, fields: dict[str, pa.DataType], rows: list[tuple]
    ) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def write_records(
        name: str,
        rows_per_patient: int,
        fields: dict[str, pa.DataType],
        generate_values,
    ) -> None:
        def random_patient_id() -> str | None:
            return (
                patient_ids[0]
                if rng.random() < 1 / 3
                else inject_edge_case([None, "stranger"], choice(patient_ids), 0.04)
            )

        rows = [
            (random_patient_id(), *generate_values(row_index))
            for row_index in range(rows_per_patient * patients)
        ]
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        write_table(name, {"pseudo_id": TEXT, **fields}, rows)

    timestamp_fields = {"recorded_at": TIME, "loaded_at": TIME}
    bp_fields = {
        "systolischebloeddrukwaarde": DOUBLE,
        "diastolischebloeddrukwaarde": DOUBLE,
    }
    lab_test_codes = ["RKRE;BL"] * 4 + [
        "XGLU;BL",
        "XKAL;BL",
        "007",
        "7",
        "rkre;bl",
        "RKRE;BL ",
        "",
        None,
    ]
    write_table(
        "patients",
        {
            "pseudo_id": TEXT,
            "geboortejaar": INT,
            "geboortemaand": INT,
            "geslacht": TEXT,
            "overlijdensdatum": TEXT,
        },
        [
            (
                patient_id,
                inject_edge_case([None, 0, 9999], choice([1950, 1951, 1970])),
                choice([None, 0, 3, 12]),
                inject_edge_case(
                    [None, "", "man", "Vrouw ", "NA"], choice(["Man", "Vrouw"])
                ),
                choice([None, random_date_string()]),
            )
            for patient_id in patient_ids
        ],
    )
    write_records(
        "admissions",
        4,
        {
            "opnamedatum": TEXT,
            "ontslagdatum": TEXT,
            "specialisme": TEXT,
            "loaded_at": TIME,
        },
        lambda _: (
            random_date_string(),
            random_date_string(),
            choice([None, "", "Zorg", "cardio", "😀", "￿"]),
            random_record_times()[1],
        ),
    )
    smoking_answers = [
        "Ja",
        "Nee",
        "Nee",
        "N.b.",
        "missing",
        None,
        "ja",
        "Ja ",
        "",
        "NA",
    ]
    write_records(
        "smoking_records",
        3,
        {"ishuidigeroker": TEXT, **timestamp_fields},
        lambda _: (choice(smoking_answers), *random_record_times()),
    )
    write_records(
        "bmi_readings",
        5,
        {"patientcontactid": LONG, "bmi": DOUBLE, **timestamp_fields},
        lambda _: (random_contact_id(), random_number(27, 4), *random_record_times()),
    )
    write_records(
        "bp_readings",
        6,
        {"patientcontactid": LONG, **bp_fields, **timestamp_fields},
        lambda _: (
            random_contact_id(),
            random_number(135, 4),
            random_number(80, 9),
            *random_record_times(),
        ),
    )
    write_records(
        "diagnoses",
        4,
        {"diagnoseomschrijving": TEXT, **timestamp_fields},
        lambda _: (choice(DIAGNOSES), *random_record_times()),
    )
    write_records(
        "medications",
        8,
        {"atcklassecode": TEXT, "toedieningsroute": TEXT, **timestamp_fields},
        lambda _: (
            choice(DRUGS),
            choice(["oraal", "NA", "na", "NA ", "NASAAL", "", None]),
            *random_record_times(),
        ),
    )
    write_records(
        "lab_results",
        14,
        {
            "bepalingcode": TEXT,
            "uitslagnumeriek": DOUBLE,
            "result_id": LONG,
            **timestamp_fields,
        },
        lambda row_index: (
            choice(lab_test_codes),
            random_number(85, 20),
            (row_index - 50) << 40,
            *random_record_times(),
        ),
    )
    write_records(
        "observations",
        8,
        {
            "item_code": INT,
            "reading": DOUBLE,
            "observation_id": LONG,
            **timestamp_fields,
        },
        lambda row_index: (
            choice([7, 101, 102, 103, 201, -5, None]),
            random_number(70, 9),
            row_index,
            *random_record_times(),
        ),
    )
    normal_range_fields = {"normal_low": DOUBLE, "normal_high": DOUBLE}
    write_table(
        "lab_codes",
        {"bepalingcode": TEXT, "test_name": TEXT, "unit": TEXT, **normal_range_fields},
        LAB_CODES if patients else [],
    )
    return str(output_dir)
