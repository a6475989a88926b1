from datetime import date, datetime, timedelta
from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from cohortloom import SpecError, UnknownColumnError
from cohortloom.operators import cleaning
from tests.helpers import assert_rows


def test_select_columns_uses_requested_order_and_case(frame):
    df = frame("id int, BMI double", [(1, 2.0)])
    assert cleaning.select_columns(df, ["Bmi", "ID"]).columns == ["Bmi", "ID"]
    with pytest.raises(UnknownColumnError):
        cleaning.select_columns(df, ["weight"])


def test_rename_columns_allows_swaps_and_rejects_collisions(frame):
    df = frame("a int, b int", [(1, 2)])
    assert cleaning.rename_columns(df, {"A": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(SpecError, match="twice"):
        cleaning.rename_columns(df, {"a": "B"})


def test_cast_to_text_returns_null_for_null_and_nan(frame):
    df = frame("a int, b double", [(7, nan), (None, 1.5)])
    assert_rows(cleaning.cast_to_text(df, ["a", "b"]), [("7", None), (None, "1.5")])


def test_drop_missing_checks_subset_or_all_columns(frame):
    df = frame("a string, b double", [("x", inf), (None, 0.0), ("", nan), ("y", None)])
    assert_rows(cleaning.drop_missing(df), [("x", inf)])
    assert_rows(cleaning.drop_missing(df, "B"), [("x", inf), (None, 0.0)])
    assert cleaning.drop_missing(df, []).count() == 4


def test_fill_missing_widens_column_types_only_when_needed(frame):
    df = frame(
        "a int, b int, c double, d int, e string, f date",
        [(None, None, nan, None, None, None)],
    )
    filled_df = cleaning.fill_missing(
        df, {"A": 6.5, "b": 0, "c": 1, "d": "missing", "e": 0, "f": "2020-01-01"}
    )
    assert [dtype for _, dtype in filled_df.dtypes] == [
        "double",
        "int",
        "double",
        "string",
        "string",
        "date",
    ]
    assert_rows(filled_df, [(6.5, 0, 1.0, "missing", "0", date(2020, 1, 1))])
    with pytest.raises(UnknownColumnError):
        cleaning.fill_missing(df, {"g": 0})


def test_fill_missing_applies_scalar_to_columns_of_matching_type(frame):
    df = frame("a int, b string, c boolean", [(None, None, None)])
    assert_rows(cleaning.fill_missing(df, 0), [(0, None, None)])
    assert_rows(cleaning.fill_missing(df, "?"), [(None, "?", None)])
    assert_rows(cleaning.fill_missing(df, False), [(None, None, False)])


def test_replace_sentinel_replaces_exact_matches_in_string_columns(frame):
    df = frame("a string, b int", [("NA", 1), ("na", 2), ("NA ", 3), (None, 4)])
    assert_rows(
        cleaning.replace_sentinel(df, "NA", "missing"),
        [("missing", 1), ("na", 2), ("NA ", 3), (None, 4)],
    )


def test_parse_dates_distinguishes_missing_from_invalid(frame):
    df = frame("t string", [(" 2020-01-05 ",), ("  ",), (None,), ("\t",), ("soon",)])
    parsed_df = cleaning.parse_dates(df, "T", trim=True, status="status")
    assert_rows(
        parsed_df,
        [
            (datetime(2020, 1, 5), "parsed"),
            *[(None, "missing")] * 2,
            *[(None, "bad")] * 2,
        ],
    )


def test_strict_parsing_reports_invalid_value_and_allows_blanks(frame):
    assert_rows(
        cleaning.parse_dates(frame("t string", [("",), (None,)]), "t", strict=True),
        [(None,), (None,)],
    )
    with pytest.raises(
        PySparkException, match="Unreadable date in column t: '2020-02-30'"
    ):
        cleaning.parse_dates(
            frame("t string", [("2020-02-30",)]), "t", strict=True
        ).collect()


def test_parse_dates_casts_date_columns_to_timestamp(frame):
    assert_rows(
        cleaning.parse_dates(frame("t date", [(date(2020, 1, 5),)]), "t"),
        [(datetime(2020, 1, 5),)],
    )


@pytest.mark.parametrize(
    "start, level, expected",
    [
        ("admitted", None, timedelta(days=61, hours=12)),
        ("admitted", "second", 5_313_600),
        ("admitted", "day", 61),
        ("admitted", "year", 1),
        ("born", "year", 70),
    ],
)
def test_add_difference_supports_time_units(frame, start, level, expected):
    df = frame(
        "born int, admitted date, died timestamp_ntz",
        [(1950, date(2019, 12, 31), datetime(2020, 3, 1, 12))],
    )
    assert (
        cleaning.add_difference(df, "gap", start=start, end="died", level=level)
        .first()
        .gap
        == expected
    )


def test_numeric_difference_is_signed_and_null_for_missing_operand(frame):
    df = frame("a double, b double", [(5.0, 2.0), (nan, 2.0)])
    assert_rows(
        cleaning.add_difference(df, "gap", start="a", end="b").select("gap"),
        [(-3.0,), (None,)],
    )


@pytest.mark.parametrize(
    "start, end, level", [("t", "t", "month"), ("n", "t", None), ("text", "text", None)]
)
def test_add_difference_rejects_unsupported_types_and_units(frame, start, end, level):
    with pytest.raises(SpecError):
        cleaning.add_difference(
            frame("t date, n int, text string", []),
            "gap",
            start=start,
            end=end,
            level=level,
        )
