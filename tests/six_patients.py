"""A synthetic six-patient study, small enough to verify by hand.

Column names are upper case in the data and mixed case in the transforms, as they tend to be in practice.
"""

from __future__ import annotations

import gzip
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.feather
import pyarrow.parquet

SOURCE_TABLES = {
    "PEOPLE": (
        "ID BORN SEX DIED",
        [
            ("p1", 1950, "Man", "2020-03-01 12:00:00"),
            ("p2", 1962, "Vrouw", None),
            ("p3", 1980, "Onbekend", "2021-01-01"),
            ("p4", 1975, "Man", None),
            ("p5", 1990, "Vrouw", None),
            ("p6", 1945, "Man", None),
        ],
    ),
    "STAYS": (
        "ID ADMITTED",
        [
            *[
                ("p1", "2020-02-10"),
                ("p1", "2019-12-31"),
                ("p2", None),
                ("p2", "2018-01-15"),
                ("p2", "2001-02-30"),
            ],
            *[
                ("p3", "2021-01-03"),
                ("p4", "2017-05-05"),
                ("p9", "2016-08-08"),
                (None, "2001-01-01"),
            ],
        ],
    ),
    "SMOKING": (
        "ID SMOKES",
        [("p1", "Nee"), ("p1", "Ja"), ("p2", "N.b."), ("p2", None), ("p3", "Soms")],
    ),
    "WEIGHT": (
        "ID VISIT BMI",
        [
            *[
                ("p1", 20, 31.0),
                ("p1", 10, 27.5),
                ("p2", None, 40.0),
                ("p2", 30, 22.0),
                ("p3", 40, 25.0),
            ],
            *[
                ("p3", 40, 24.0),
                ("p4", 50, None),
                ("p4", 51, 26.0),
                ("p5", 60, 21.0),
                ("p6", 70, 29.0),
            ],
        ],
    ),
    "PRESSURE": (
        "ID VISIT SYSTOLIC",
        [
            *[("p1", 11, 140.5), ("p1", 20, 150.0), ("p2", 30, 120.0)],
            *[("p3", 41, 130.0), ("p4", 50, 125.0), ("p5", 61, 110.0)],
        ],
    ),
    "HISTORY": (
        "ID NOTE",
        [
            ("p1", "Diabetes mellitus"),
            ("p1", "Hypertensie"),
            ("p2", None),
            ("p3", "Geen diabetes"),
        ],
    ),
    "DOSES": (
        "ID ATC",
        [
            ("p1", "C09AA05"),
            ("p1", "C07AB02"),
            ("p1", "NA"),
            ("p2", "C09BB01"),
            ("p2", None),
            ("p3", "C09BX05"),
        ],
    ),
    "LAB": (
        "ID TEST RESULT N",
        [
            *[
                ("p1", "RKRE;BL", 80.0, 1),
                ("p1", "RKRE;BL", 95.5, 2),
                ("p1", "RKRE;BL", None, 3),
            ],
            *[
                ("p2", "RKRE;BL", 70.0, 4),
                ("p2", "RKRE;BL", 72.0, 5),
                ("p2", "RKRE;BL", 68.0, 6),
            ],
            ("p3", "X", 140.0, 7),
        ],
    ),
}

EXPECTED_COLUMNS = [
    "ID",
    "Sex",
    "Age",
    "Smokes",
    "BMI",
    "diabetes",
    "Systolic",
    "ace",
    "time",
    "beta",
    "creatinine",
]

# Excluded: p4 (first BMI is null), p6 (no blood pressure record) and p9 (not in PEOPLE).
EXPECTED_ROWS = [
    ("p1", 0, 69, 1, 27.5, 1, 140.5, 1, timedelta(days=61, hours=12), 1, 95.5),
    ("p2", 1, 56, 0, 22.0, 0, 120.0, 0, None, 0, 68.0),
    ("p3", None, 41, 0, 24.0, 1, 130.0, 1, timedelta(days=-2), 0, None),
    ("p5", 1, None, 0, 21.0, 0, 110.0, None, None, None, None),
]


def table(name: str) -> pa.Table:
    header, rows = SOURCE_TABLES[name]
    return pa.table(dict(zip(header.split(), map(list, zip(*rows)))))


def export_table(arrow_table: pa.Table, path: Path) -> None:
    if path.suffix == ".parquet":
        pyarrow.parquet.write_table(arrow_table, path)
    elif path.suffix == ".feather":
        pyarrow.feather.write_feather(arrow_table, path)
    else:
        with (gzip.open if path.suffix == ".gz" else open)(path, "wb") as file:
            pyarrow.csv.write_csv(arrow_table, file)


def make_step(func: str, **kwargs: object) -> dict:
    return {"func": func, "kwargs": kwargs}


def build_study_spec(folder: Path, suffix: str = ".parquet") -> dict:
    """Build the study spec, exporting sources to ``folder``. An empty ``suffix`` references warehouse tables instead."""
    sources = {
        name + suffix: header.split() for name, (header, _) in SOURCE_TABLES.items()
    }
    sources["LAB" + suffix] = ["ID", "TEST", {"RESULT": [{"RKRE;BL": "CREATININE"}]}]
    if suffix:
        for name in SOURCE_TABLES:
            export_table(table(name), folder / (name + suffix))
    drug_flags = {
        name: {"meds": "Atc", "out_col": name, "id_col": "id"}
        for name in ("ace", "beta")
    }
    return {
        "absolute_path": str(folder),
        "preprocessing": str(folder / "out"),
        **sources,
        "PreTransforms": {
            "Died": make_step("datetime", col_to_date="Died"),
            "Admitted": make_step(
                "datetime_keepfirst",
                col_to_date="Admitted",
                sort_col="admitted",
                drop_col="id",
            ),
            "Smokes": make_step("smokerprocess", smoking="Smokes", id_col="id"),
            "BMI": make_step("keepfirst", sort_col="Visit", drop_col="id"),
            "Systolic": make_step("keepfirst", sort_col="visit", drop_col="id"),
            "Note": make_step(
                "diagnoseprocess_simple",
                disease="diabetes",
                search_col="Note",
                id_col="id",
            ),
            "Atc": make_step("chain", funcs=["ace", "beta"], kwargs=drug_flags),
        },
        "MergedTransforms": {
            "Sex": make_step("map", map={"Man": 0, "Vrouw": 1}),
            "Age": make_step("diff", start="Born", end="Admitted", level="year"),
            "time": make_step("diff", start="Admitted", end="Died"),
            "fill": make_step("fillna", values={"Smokes": 0, "diabetes": 0}),
            "drop": make_step("dropna", subset=["BMI", "Systolic"]),
        },
        "final_cols": EXPECTED_COLUMNS[1:],
    }
