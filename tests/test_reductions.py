from datetime import datetime
from math import inf, nan

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom import presets
from cohortloom.operators import reductions
from tests.helpers import assert_rows, physical_plan

nullable_small_ints = st.none() | st.integers(0, 3)


def nulls_last_sort_key(values):
    return [(value is None, value) for value in values]


def test_keep_first_returns_entire_row_including_nulls(frame):
    rows = [
        ("a", 2, 30.0),
        ("a", 1, nan),
        ("b", None, 1.0),
        ("b", 9, 2.0),
        (None, 5, 3.0),
        (None, 4, 4.0),
    ]
    first_df = reductions.keep_first(
        frame("id string, visit long, bmi double", rows), "ID", "Visit"
    )
    assert_rows(first_df, [("a", 1, None), ("b", 9, 2.0), (None, 4, 4.0)])


@settings(max_examples=12, deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(*[nullable_small_ints] * 4), max_size=30),
    partitions=st.integers(1, 5),
)
def test_keep_first_matches_sort_regardless_of_partitioning(frame, rows, partitions):
    df = frame("a int, id int, visit int, b int", rows).repartition(partitions)
    sorted_rows = sorted(
        rows,
        key=lambda row: nulls_last_sort_key([row[2], row[0], row[3]]),
        reverse=True,
    )
    assert_rows(
        reductions.keep_first(df, "id", "visit"),
        {row[1]: row for row in sorted_rows}.values(),
    )


def test_keep_first_preserves_non_orderable_columns(frame):
    df = frame(
        "id int, visit int, tags map<string, int>", [(1, 2, {"b": 2}), (1, 1, {"a": 1})]
    )
    assert reductions.keep_first(df, "id", "visit").first().tags == {"a": 1}


def test_keep_first_deduplicates_key_only_input(frame):
    assert_rows(
        reductions.keep_first(frame("id int", [(1,), (1,), (2,)]), "id", "id"),
        [(1,), (2,)],
    )


def test_keep_earliest_orders_by_date_and_retains_keys_without_valid_dates(frame):
    rows = [
        ("a", "02-01-2020", "x"),
        ("a", "31-12-2019", "y"),
        ("a", "?", "a"),
        ("b", "?", "z"),
    ]
    earliest_df = reductions.keep_earliest(
        frame("id string, at string, ward string", rows), "id", "at", ["dd-MM-yyyy"]
    )
    assert_rows(earliest_df, [("a", datetime(2019, 12, 31), "y"), ("b", None, "z")])


def test_flag_keywords_searches_long_text_without_truncation(frame):
    rows = [
        ("a", "x" * 100_000 + "DIABETES"),
        ("a", "copd"),
        ("b", None),
        (None, "diabetes"),
    ]
    keywords = {"diabetes": "diabetes", "c.o.p.d.": "COPD"}
    flags_df = reductions.flag_keywords(
        frame("id string, text string", rows), "id", "text", keywords
    )
    assert flags_df.columns == ["id", "diabetes", "c.o.p.d."]
    assert_rows(flags_df, [("a", 1, 1), ("b", 0, 0)])


def test_flag_codes_returns_one_row_per_key_with_one_shuffle(frame):
    doses_df = frame(
        "id string, code string",
        [("a", "C09AA05"), ("a", "C07AB02"), ("a", "NA"), ("b", None)],
    )
    flags_df = reductions.flag_codes(doses_df, "id", "code", presets.DRUG_CLASSES)
    assert physical_plan(flags_df).count("Exchange") == 1
    assert_rows(flags_df, [("a", 1, 1), ("b", 0, 0)])


def test_unmapped_labels_have_null_score(frame):
    rows = [
        ("yes", "Nee"),
        ("yes", "Ja"),
        ("no", None),
        ("no", "ja"),
        ("unknown", "Soms"),
        ("unknown", ""),
    ]
    df = frame("id string, smokes string", rows)
    scores_df = reductions.flag_mapped_max(
        df, "id", "smokes", presets.SMOKING_SCORES, presets.MISSING_LABEL
    )
    assert_rows(scores_df, [("yes", 1), ("no", 0), ("unknown", None)])


def test_first_finite_skips_null_nan_and_infinity(frame):
    rows = [
        ("a", 1, None),
        ("a", 2, nan),
        ("a", 3, -inf),
        ("a", 5, 9.0),
        ("a", 4, 0.0),
        ("b", 1, inf),
    ]
    df = frame("id string, n long, value double", rows)
    assert_rows(
        reductions.first_finite(df, "id", "value", "n"), [("a", 0.0), ("b", None)]
    )
