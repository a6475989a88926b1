"""Tests for hospital stays and other time-based jobs, using synthetic records and hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import inf

from cohortloom.hospital import deliveries, histories, stays
from tests.helpers import assert_rows

parse_timestamp = datetime.fromisoformat

ADMISSIONS = [
    ("same day", "2024-01-07 01:23:00", "2024-01-07"),
    ("reversed", "2024-01-07 10:00:00", "2024-01-05 10:00:00"),
    ("open", "2024-01-07", None),
    ("open", "2024-01-09", "2024-02-30"),
    ("transfer", "2024-01-01", "2024-01-03 12:00:00", "ICU"),
    ("transfer", "2024-01-03 12:00:00", "2024-01-05 09:00:00", "CAR"),
    ("transfer", "2024-02-04 09:00:00", "2024-02-05 09:00:00", "CAR"),
    ("transfer", "2024-03-06 09:00:01", "2024-03-07 09:00:00", "CAR"),
    ("overlap", "2024-01-01", "2024-01-20 08:00:00", "CAR"),
    ("overlap", "2024-01-01", "2024-01-20 08:00:00", "CAR"),
    ("overlap", "2024-01-01", "2024-01-20 08:00:00", None),
    ("overlap", "2024-01-02", "2024-01-03", "ICU"),
    ("overlap", "2024-01-10", None, "ICU"),
    ("late", "2024-12-20", "2024-12-21"),
    ("late", "2024-12-31", "2024-12-31"),
    ("undated", "07-01-2024", "2024-01-08"),
    (None, "2024-01-01", "2024-01-02"),
]
# Columns: patient ID, admission time, discharge time, registration count, next admission time, readmission flag.
STAYS = [
    (
        "same day",
        parse_timestamp("2024-01-07 01:23"),
        parse_timestamp("2024-01-07 23:59:59"),
        1,
        None,
        0,
    ),
    ("reversed", parse_timestamp("2024-01-07 10:00"), None, 1, None, None),
    (
        "open",
        parse_timestamp("2024-01-07"),
        None,
        1,
        parse_timestamp("2024-01-09"),
        None,
    ),
    ("open", parse_timestamp("2024-01-09"), None, 1, None, None),
    (
        "transfer",
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-01-05 09:00"),
        2,
        parse_timestamp("2024-02-04 09:00"),
        1,
    ),
    (
        "transfer",
        parse_timestamp("2024-02-04 09:00"),
        parse_timestamp("2024-02-05 09:00"),
        1,
        parse_timestamp("2024-03-06 09:00:01"),
        0,
    ),
    (
        "transfer",
        parse_timestamp("2024-03-06 09:00:01"),
        parse_timestamp("2024-03-07 09:00"),
        1,
        None,
        0,
    ),
    (
        "overlap",
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-01-20 08:00"),
        4,
        None,
        0,
    ),
    (
        "late",
        parse_timestamp("2024-12-20"),
        parse_timestamp("2024-12-21 23:59:59"),
        1,
        parse_timestamp("2024-12-31"),
        1,
    ),
    (
        "late",
        parse_timestamp("2024-12-31"),
        parse_timestamp("2024-12-31 23:59:59"),
        1,
        None,
        None,
    ),
]


def test_overlapping_or_adjacent_registrations_merge_into_one_stay(spark, hospital_of):
    assert_rows(
        stays.hospital_stays(spark, hospital_of(admissions=ADMISSIONS)),
        [stay[:4] for stay in STAYS],
    )


def test_readmission_requires_new_stay_and_negative_flag_requires_full_follow_up(
    spark, hospital_of
):
    folder = hospital_of(admissions=ADMISSIONS)
    assert_rows(
        stays.readmissions(spark, folder), [stay[:3] + stay[4:] for stay in STAYS]
    )
    extended_follow_up_df = stays.readmissions(spark, folder, records_end="2025-06-01")
    assert_rows(
        extended_follow_up_df.filter("pseudo_id = 'late'").select("readmitted"),
        [(1,), (0,)],
    )


def test_values_are_forward_filled_only_within_a_stay(spark, hospital_of):
    first_admission = parse_timestamp("2024-03-30 10:00")
    second_admission = parse_timestamp("2024-04-01 15:00")
    pressures = {
        "03-30 09:59": [99.0],
        "03-31 02:30": [130.0, 120.0],
        "03-31 08:00": [inf],
        "04-01 13:00": [98.0],
    }
    doses = [
        ("A", first_admission),
        ("A", parse_timestamp("2024-03-30 11:00")),
        ("B", first_admission),
        ("NA", first_admission),
        ("", second_admission),
        ("C", None),
    ]
    folder = hospital_of(
        admissions=[
            ("p", str(first_admission), "2024-04-01 12:00:00"),
            ("p", str(second_admission), "2024-04-02"),
            ("open", "2024-04-01"),
        ],
        bp_readings=[
            ("p", 1, value, None, parse_timestamp(f"2024-{ts}"))
            for ts, values in pressures.items()
            for value in values
        ],
        lab_results=[
            ("p", "RKRE;BL", 80.0, 1, parse_timestamp("2024-04-01 12:00")),
            ("p", "XGLU;BL", 5.0, 2, first_admission),
        ],
        observations=[
            ("p", 101, 70.0, second_admission),
            ("p", 102, 37.0, second_admission),
            ("open", 101, 60.0, second_admission),
        ],
        medications=[("p", drug, None, ts) for drug, ts in doses],
    )
    expected = [
        ("p", first_admission, date(2024, 3, 30), None, None, None, 2),
        ("p", first_admission, date(2024, 3, 31), 120.0, None, None, 0),
        ("p", first_admission, date(2024, 4, 1), 120.0, 80.0, None, 0),
        ("p", second_admission, date(2024, 4, 1), None, None, 70.0, 0),
        ("p", second_admission, date(2024, 4, 2), None, None, 70.0, 0),
    ]
    assert_rows(stays.stay_courses(spark, folder), expected)


def test_kidney_injury_screen_uses_exact_48_hour_and_7_day_lookback_windows(
    spark, hospital_of
):
    series = [
        (0, 60.0),
        (0, 100.0),
        (48, 86.5),
        (49, 89.0),
        (168, 90.0),
        (169, 90.0),
        (400, 500.0),
        (1, 9.0),
    ]
    start = parse_timestamp("2024-03-29 12:00")
    lab_rows = [
        ("p", "RKRE;BL", value, n, start + timedelta(hours=hours))
        for n, (hours, value) in enumerate(series)
    ]
    screened_df = histories.kidney_injury_screen(
        spark, hospital_of(lab_results=lab_rows * 2)
    )
    expected = [
        (0, None, None, None),
        (1, None, None, None),
        (2, 60.0, 60.0, 1),
        (3, 86.5, 60.0, 0),
    ]
    expected += [(4, None, 60.0, 1), (5, 90.0, 86.5, 0), (6, None, None, None)]
    assert_rows(
        screened_df.select("result_id", "low_48h", "low_7d", "injury"), expected
    )


def test_features_at_admission_do_not_leak_future_data(spark, hospital_of):
    admitted_at = parse_timestamp("2024-01-07")
    after_admission = parse_timestamp("2024-01-07 00:00:01")
    folder = hospital_of(
        admissions=[("p", "2024-01-07"), ("p", "2024-01-08")],
        bmi_readings=[("p", 1, 20.0, admitted_at), ("p", 2, 30.0, after_admission)],
        diagnoses=[("p", "Diabetes", after_admission)],
    )
    features_df = histories.features_at_admission(spark, folder).select(
        "opnamedatum", "bmi", "diabetes"
    )
    assert_rows(
        features_df, [(admitted_at, 20.0, 0), (parse_timestamp("2024-01-08"), 30.0, 1)]
    )


def test_irregular_csv_files_are_ingested_as_typed_tables(spark, tmp_path):
    header = b"pseudo_id,recorded_at,diagnoseomschrijving\r\n"
    (tmp_path / "diagnoses.csv").write_bytes(header + b'p,," a\r\n\nb"\n  \nNA\r\n')
    header = b"pseudo_id,recorded_at,uitslagnumeriek,bepalingcode\n"
    (tmp_path / "lab_results.csv").write_bytes(
        header + b"p,2024-03-31 02:30:00.000001,0.1,007\r\n\r\nq,,NaN\n"
    )
    expected = [
        ("diagnoses", "p", None, None, " a\r\n\nb"),
        ("diagnoses", None, None, None, None),
    ]
    expected += [
        ("lab_results", "p", parse_timestamp("2024-03-31 02:30:00.000001"), 0.1, "007")
    ]
    expected += [("lab_results", "q", None, None, None)]
    assert_rows(
        deliveries.land_deliveries(spark, str(tmp_path), str(tmp_path / "landed")),
        expected,
    )
    assert (
        spark.read.parquet(str(tmp_path / "landed" / "lab_results.parquet")).count()
        == 2
    )
