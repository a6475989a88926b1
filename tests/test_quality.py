import random
import statistics
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from cohortloom import RepeatedKeyError, SpecError
from cohortloom.operators import quality, sketches
from cohortloom.operators.statistics import describe_groups, profile
from tests.helpers import assert_rows


def test_duplicate_keys_are_reported_and_rejected(frame):
    df = frame("id string", [("a",), ("a",), ("A",), (None,), (None,)])
    assert_rows(quality.find_duplicate_keys(df, "id"), [("a", 2)])
    quality.require_unique(df.distinct(), "id", "people")
    with pytest.raises(RepeatedKeyError, match="people repeats keys.*'a'"):
        quality.require_unique(df, "id", "people")


def test_repeated_values_audit_counts_groups_with_more_than_two_values(frame):
    rows = [
        *[("a", "K", 1.0)] * 3,
        ("b", "K", 1.0),
        ("b", "K", 1.0),
        ("b", "K", nan),
        ("c", "L", None),
    ]
    audit_df = quality.audit_repeated_values(
        frame("id string, code string, v double", rows), "id", "code", "v"
    )
    assert_rows(audit_df, [("K", 2, 1), ("L", 1, 0)])


def test_source_quality_treats_nan_as_null_and_lists_empty_sources(frame):
    people_df = frame("id string", [("a",), ("b",)])
    records_df = frame(
        "id string, v double",
        [("a", nan), ("a", None), (None, 1.0), (None, 1.0), ("z", 1.0)],
    )
    report_df = quality.source_quality(
        {"records": records_df, "empty": records_df.limit(0)}, people_df, "id"
    )
    assert_rows(report_df, [("records", 5, 2, 1, 2, 1), ("empty", 0, 0, 0, 0, 0)])


def test_unmapped_values_accepts_list_or_lookup_table(frame):
    df = frame(
        "id string, sex string",
        [("a", "Man"), ("a", "man"), ("a", "man"), (None, ""), ("b", None)],
    )
    for known_values in (["Man"], frame("sex string", [("Man",)])):
        assert_rows(
            quality.unmapped_values(df, "id", "sex", known_values),
            [("man", 2, 1), ("", 1, 0)],
        )


def test_attrition_counts_each_row_once_and_includes_unused_reasons(frame):
    exclusion_rules = {
        "negative": col("v") < 0,
        "small": col("v") < 5,
        "huge": col("v") > 99,
    }
    counts_df = quality.attrition(
        frame("v int", [(-1,), (1,), (7,), (None,)]), exclusion_rules
    )
    assert_rows(counts_df, [("negative", 1), ("small", 1), ("huge", 0), ("kept", 2)])


def test_compare_tables_classifies_changes_and_rejects_mismatched_columns(frame):
    old_df = frame(
        "id int, Z int, a int", [(1, None, None), (2, 1, None), (3, None, None)]
    )
    new_df = frame(
        "id int, a int, z int", [(1, None, None), (2, 1, None), (4, None, None)]
    )
    changes_df = quality.compare_tables(old_df, new_df, "id")
    assert_rows(
        changes_df, [(2, "update", "a,z"), (3, "delete", None), (4, "insert", None)]
    )
    with pytest.raises(SpecError):
        quality.compare_tables(old_df, new_df.drop("a"), "id")


def test_profile_excludes_infinities_from_both_counts(frame):
    df = frame(
        "A double, b int, c int",
        [(1.0, 5, None), (3.0, None, None), (inf, None, None), (nan, None, None)],
    )
    expected = [
        ("a", 1, 2, 1.0, 3.0, 2.0, 2**0.5),
        ("b", 3, 1, 5.0, 5.0, 5.0, None),
        ("c", 4, 0, *[None] * 4),
    ]
    assert_rows(profile(df, df.columns), expected)


def test_medians_are_exact_for_odd_even_tied_and_large_groups(frame):
    rng = random.Random(5)
    groups = {
        "odd": [3.0, 1.0, 2.0],
        "even": [1.0, 1.0, 4.0, 9.0],
        "tied": [2.0, 2.0, 2.0, 7.0],
        None: [float(rng.randrange(5000)) for _ in range(4000)],
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, inf, None]
    ] + [("void", nan)]
    df = frame("g string, v double", rows)
    stats_df = describe_groups(
        df, "g", count="n", means={"m": "v"}, medians={"md": "v"}
    )
    expected = [
        (g, len(v) + 2, statistics.fmean(v), statistics.median(v))
        for g, v in groups.items()
    ]
    assert_rows(stats_df, [*expected, ("void", 1, None, None)])


def test_approx_quantiles_are_within_rank_tolerance(spark):
    df = spark.range(200_000).select(
        lit("K").alias("code"), (col("id") * 7919 % 200_000).cast("double").alias("v")
    )
    row = sketches.approx_quantiles(df, "code", "v", {"low": 0.01, "mid": 0.5}).first()
    assert row.n_values == 200_000
    assert (row.low, row.mid) == pytest.approx((2_000, 100_000), abs=200)


def test_approx_coverage_counts_empty_string_keys(spark):
    high_cardinality_df = spark.range(300_000).select(
        lit("many").alias("code"), (col("id") % 100_000).cast("string").alias("id")
    )
    df = high_cardinality_df.union(
        spark.sql("VALUES ('few', ''), ('few', NULL), (NULL, 'a')")
    )
    estimates = {
        row.code: row
        for row in sketches.approx_coverage(df, "code", "id", "keys").collect()
    }
    assert tuple(estimates.pop("few")) == ("few", 1, 1)
    assert estimates.pop("many")["keys"] == pytest.approx(100_000, rel=0.03)
    assert not estimates


def test_finds_heavy_hitters_among_many_infrequent_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS k"
    df = spark.range(100_000).selectExpr(key_expr)
    assert_rows(sketches.find_heavy_hitters(df, "k", 0.01), [(-1, 1000)])
