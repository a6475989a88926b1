from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from cohortloom import SpecError, UnknownColumnError, presets
from cohortloom.functions import dates, flags
from cohortloom.functions.missing import finite_or_null
from cohortloom.functions.names import column, resolve_column, resolve_columns
from tests.helpers import settings

# Synthetic, deliberately invalid timestamp strings.
INVALID_ISO_TIMESTAMPS = [
    *(
        "",
        " ",
        "NA",
        "2020",
        "2020-1-5",
        "2020-02-30",
        "0000-00-00",
        "0000-01-01",
        "2020-01-05 24:00:00",
    ),
    *(
        "2020-01-05 10:00:60",
        "2020-01-05T10:00:00",
        "2020-01-05 10:00:00+02:00",
        " 2020-01-05",
        "2020-01-05\n",
    ),
    *("today", "epoch", "05-01-2020", "٢٠٢٠-٠١-٠٥", None),
]


@pytest.fixture
def evaluate(frame):
    def evaluate_expression(schema, inputs, expression):
        return [
            row[0]
            for row in frame(schema, [(value,) for value in inputs])
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize("ansi", [True, False])
def test_to_timestamp_parses_only_complete_valid_iso_dates(spark, evaluate, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(
            evaluate("t string", INVALID_ISO_TIMESTAMPS, dates.to_timestamp(col("t")))
        ) == {None}
        parsed = evaluate(
            "t string",
            ["2020-02-29", "1899-12-31 23:59:59"],
            dates.to_timestamp(col("t")),
        )
    assert parsed == [datetime(2020, 2, 29), datetime(1899, 12, 31, 23, 59, 59)]


def test_custom_formats_require_valid_dates_and_exact_field_widths(evaluate):
    texts = [
        "05-01-2020",
        "5-1-2020",
        "30-02-2020",
        "05-01-20",
        "05-01-20201",
        "05-01-+20201",
        "01-01-0000",
    ]
    parsed = evaluate("t string", texts, dates.to_timestamp(col("t"), ["dd-MM-yyyy"]))
    assert parsed == [datetime(2020, 1, 5), *[None] * 6]


@pytest.mark.parametrize(
    "text, pattern",
    [("2021-03-28 02:30:00", None), ("28 Mar 2021 02:30", "dd MMM yyyy HH:mm")],
)
def test_to_timestamp_preserves_times_in_dst_gap(evaluate, text, pattern):
    parsed = dates.to_timestamp(col("t"), [pattern] if pattern else dates.ISO_FORMATS)
    assert evaluate("t string", [text], parsed) == [datetime(2021, 3, 28, 2, 30)]


def test_timestamps_with_offset_are_converted_to_utc(evaluate):
    parsed = dates.to_timestamp(col("t"), ["yyyy-MM-dd'T'HH:mmXXX"])
    texts = ["2020-01-05T10:00+02:00", "2020-01-05T10:00"]
    assert evaluate("t string", texts, parsed) == [datetime(2020, 1, 5, 8), None]


def test_durations_ignore_daylight_saving_and_are_floored(evaluate):
    ends = [datetime(2021, 3, 29), datetime(2021, 3, 27, 23, 59, 59, 999_999)]
    start = dates.timestamp_ntz_literal("2021-03-28")
    assert evaluate(
        "t timestamp_ntz", ends, dates.whole_seconds_between(start, col("t"))
    ) == [86_400, -1]
    assert evaluate(
        "t timestamp_ntz", ends, dates.whole_days_between(start, col("t"))
    ) == [1, -1]


def test_contains_term_matches_literal_substrings_case_insensitively(evaluate):
    texts = ["oud C.V.A.", "cXvXaX", None, "geen c.v.a.!"]
    assert evaluate("t string", texts, flags.contains_term(col("t"), "C.v.a.")) == [
        1,
        0,
        0,
        1,
    ]
    assert evaluate("t string", [None], flags.contains_term(col("t"), "0")) == [0]


def test_ace_codes_match_exactly(evaluate):
    assert len(set(presets.ACE_INHIBITORS)) == 47
    codes = [
        "C09AA01",
        "C09BB12",
        "C09BB01",
        "C09AA17",
        "c09aa01",
        "C09AA01 ",
        "C09AA",
        None,
    ]
    assert evaluate(
        "c string", codes, flags.in_codes(col("c"), presets.ACE_INHIBITORS)
    ) == [1, 1, 0, 0, 0, 0, 0, 0]


def test_exceeds_returns_zero_when_either_operand_is_nan_or_null(evaluate):
    assert evaluate(
        "v double", [3.0, 2.0, inf, nan, None], flags.exceeds(col("v"), 2)
    ) == [1, 0, 1, 0, 0]
    assert evaluate("v double", [nan, None], flags.exceeds(lit(inf), col("v"))) == [
        0,
        0,
    ]


def test_finite_or_null_replaces_nan_and_infinity_with_null(evaluate):
    assert evaluate(
        "v double", [0.0, -1.0, inf, -inf, nan, None], finite_or_null(col("v"))
    ) == [0.0, -1.0, *[None] * 4]


def test_column_resolution_is_case_insensitive():
    assert resolve_columns(["Id", "BMI"], ["bmi", "ID", "Bmi"]) == ["BMI", "Id"]
    with pytest.raises(UnknownColumnError, match="BMI"):
        resolve_column(["Id", "BMI"], "weight")
    with pytest.raises(SpecError, match="ambiguous"):
        resolve_column(["bmi", "BMI"], "Bmi")


def test_column_names_support_special_characters_and_sql_keywords(evaluate):
    assert evaluate("`a.b ``c``` int", [1], column("a.b `c`")) == [1]
    assert evaluate("`current_date` int", [1], column("current_date")) == [1]
