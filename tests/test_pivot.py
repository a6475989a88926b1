from math import nan

import pytest
from pyspark.sql.functions import col, lit

from cohortloom import SpecError
from cohortloom.operators import pivot as pivots
from cohortloom.operators.pivot import (
    matrix_columns,
    pivot,
    pivot_matrix,
    unpivot_matrix,
)
from tests.helpers import assert_rows, settings, stage_metrics

ALIASES = {"K": "k", "absent": "none"}


@pytest.fixture(scope="module")
def results(frame):
    rows = [
        *[
            ("a", "K", value, n)
            for n, value in enumerate([None, 8.0, 9.0, 4.0, nan, None])
        ],
        ("b", "K", None, 7),
        ("c", "k", 1.0, 8),
        (None, "K", 1.0, 9),
    ]
    return frame("id string, code string, value double, n long", reversed(rows))


@pytest.mark.parametrize(
    "agg, cell, empty",
    [
        ("first", 8.0, None),
        ("last", 4.0, None),
        ("count", 3, 0),
        ("mean", 7.0, None),
        ("sum", 21.0, None),
    ],
)
def test_each_aggregate_skips_missing_values(results, agg, cell, empty):
    wide_df = pivot(results, "id", "code", "value", ALIASES, agg=agg, sequence="n")
    assert wide_df.columns == ["id", "k", "none"]
    assert_rows(wide_df, [("a", cell, empty), ("b", empty, empty)])


def test_multiple_aggregates_add_column_suffixes(results):
    assert pivot(
        results, "id", "code", "value", {"K": "k"}, agg=["mean", "sum"]
    ).columns == ["id", "k_mean", "k_sum"]


def test_codes_are_cast_to_pivot_column_type(frame):
    int_df = frame("id int, code int, value double", [(1, 7, 1.0)])
    assert_rows(
        pivot(int_df, "id", "code", "value", {"007": "a", "x": "b"}, agg="sum"),
        [(1, 1.0, None)],
    )
    string_df = frame(
        "id int, code string, value double", [(1, "7", 1.0), (1, "007", 2.0)]
    )
    assert_rows(
        pivot(string_df, "id", "code", "value", {"007": "a", 7: "b"}, agg="sum"),
        [(1, 2.0, 1.0)],
    )


def test_order_by_sorts_nulls_last_and_breaks_ties_by_value(frame):
    rows = [
        (1, "K", 2.0, 5),
        (1, "K", 1.0, 5),
        (1, "K", 0.0, None),
        (2, "K", 3.0, None),
    ]
    df = frame("id int, code string, value double, day int", rows)
    wide_df = pivot(
        df, "id", "code", "value", {"K": "k"}, agg=["first", "last"], order_by="day"
    )
    assert_rows(wide_df, [(1, 1.0, 0.0), (2, 3.0, 3.0)])


@pytest.mark.parametrize(
    "aliases, options, complaint",
    [
        (ALIASES, {"agg": "median"}, "Unknown aggregate"),
        (ALIASES, {"agg": "last"}, "need an order"),
        ({"K": "x", "L": "X"}, {"agg": "sum"}, "twice"),
        ({}, {"agg": "sum"}, "at least one code"),
    ],
)
def test_pivot_rejects_invalid_arguments(results, aliases, options, complaint):
    with pytest.raises(SpecError, match=complaint):
        pivot(results, "id", "code", "value", aliases, **options)


def test_pivot_matrix_matches_regular_pivot_and_unpivots_to_long_format(results):
    aliases = {
        **{f"code{n}": f"column.{n}" for n in range(120)},
        "K": "upper",
        "k": "lower",
    }
    matrix_df = pivot_matrix(results, "id", "code", "value", aliases, sequence="n")
    expected_df = pivot(
        results, "id", "code", "value", {"K": "upper", "k": "lower"}, sequence="n"
    )
    assert matrix_df.columns == ["id", *aliases.values()]
    assert_rows(matrix_df.select(expected_df.columns), expected_df.collect())
    assert_rows(
        unpivot_matrix(matrix_df, "id", "code", "value", aliases),
        [("a", "K", 4.0), ("c", "k", 1.0)],
    )


def test_pivot_matrix_peak_memory_does_not_grow_with_empty_columns(spark):
    df = spark.range(0, 60_000, 1, 1).withColumns(
        {"code": col("id") % 10, "value": lit(1.0), "n": lit(0)}
    )

    def measure_peak_memory(n_columns):
        matrix_df = pivot_matrix(
            df,
            "id",
            "code",
            "value",
            {n: f"c{n}" for n in range(n_columns)},
            sequence="n",
        )
        stages = stage_metrics(
            spark, matrix_df.write.format("noop").mode("append").save
        )
        return max(stage.peakExecutionMemory() for stage in stages)

    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert measure_peak_memory(400) < 1.2 * measure_peak_memory(10)


def test_matrix_columns_generates_unique_names(frame):
    codes_df = frame(
        "code string, name string",
        [("a", "x"), ("b", "X"), ("c", None), ("d", "ID"), ("e", "x_1")],
    )
    aliases = matrix_columns(codes_df, "code", "name", ["id"])
    assert aliases == {"a": "x_1_", "b": "X_2", "c": "code_3", "d": "ID_4", "e": "x_1"}


def test_matrix_columns_raises_when_column_limit_is_exceeded(frame, monkeypatch):
    monkeypatch.setattr(pivots, "MAX_MATRIX_COLUMNS", 1)
    with pytest.raises(SpecError, match="long form"):
        matrix_columns(
            frame("code string, name string", [("a", "a"), ("b", "b")]), "code", "name"
        )
