import random
from math import nan

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cohortloom import SpecError
from cohortloom.operators import joins, skew
from cohortloom.operators.skew import skew_join
from tests.helpers import assert_rows, physical_plan, settings


@pytest.fixture
def narrow_lanes(monkeypatch, no_broadcast):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    monkeypatch.setattr(skew, "SAMPLED_ROWS_PER_LANE", 5)


def test_entity_join_left_joins_to_first_table_and_renames_conflicting_columns(frame):
    tables = {
        "people": frame("ID string, age int", [("a", 1), ("b", 2)]),
        "bmi": frame("id string, Visit int", [("a", 10), ("z", 11)]),
        "bp": frame("VISIT int, Id string", [(20, "a")]),
    }
    joined_df = joins.join_on_entity(tables, "id")
    assert joined_df.columns == ["id", "age", "Visit", "bp__VISIT"]
    assert_rows(joined_df, [("a", 1, 10, 20), ("b", 2, None, None)])


def test_numeric_and_string_join_keys_are_compared_as_strings(frame):
    tables = {
        "people": frame("id string", [("007",), ("7",), ("x",)]),
        "flags": frame("id int, flag int", [(7, 1)]),
    }
    assert_rows(
        joins.join_on_entity(tables, "id"), [("007", None), ("7", 1), ("x", None)]
    )


def test_one_to_many_join_multiplies_rows_and_preserves_column_order(
    frame, narrow_lanes
):
    tables = {
        "people": frame("id string", [("a",), ("b",)]),
        "stays": frame("id string, stay int", [("a", n) for n in range(60)]),
        "flags": frame("id string, flag int", [("a", 1)]),
    }
    joined_df = joins.join_on_entity(tables, "id", repeating=["stays"])
    assert_rows(joined_df, [*[("a", n, 1) for n in range(60)], ("b", None, None)])


def test_natural_join_uses_entity_key_only_when_no_other_columns_are_shared(frame):
    bmi = frame("id string, visit int, bmi int", [("a", 1, 20), ("a", None, 21)])
    bp = frame(
        "id string, VISIT int, bp int", [("b", 1, 120), ("a", 1, 130), ("a", None, 140)]
    )
    assert_rows(
        joins.join_natural(bmi, bp, "id"),
        [("a", 1, 20, 120), ("a", 1, 20, 130), ("a", None, 21, None)],
    )
    assert joins.join_natural(bmi, bp.drop("visit"), "id").count() == 4


def test_fan_out_preserves_non_null_keys_and_empty_branch_columns(frame):
    df = frame("id string, value int", [("a", 1), ("b", 2), (None, 1)])
    branches = {
        name: (lambda input_df, n=n: input_df.filter(col("value") == n))
        for n, name in enumerate("xyz")
    }
    combined_df = joins.fan_out(df, "id", branches)
    assert combined_df.columns == ["id", "value", "y__value", "z__value"]
    assert_rows(combined_df, [("a", None, 1, None), ("b", None, None, 2)])


def test_coalesce_tables_returns_first_non_missing_value(frame):
    people_df = frame("id string", [("a",), ("b",), ("c",)])
    lab_df = frame("id string, v double", [("a", 1.0), ("b", nan)])
    bedside_df = frame("id string, v double", [("a", 2.0), ("b", 3.0), ("z", 4.0)])
    coalesced_df = joins.coalesce_tables(
        people_df, {"lab": lab_df, "bedside": bedside_df}, "id", "v", origin="source"
    )
    assert_rows(
        coalesced_df, [("a", 1.0, "lab"), ("b", 3.0, "bedside"), ("c", None, None)]
    )


@pytest.mark.parametrize("size", [3, 500])
def test_small_and_large_mappings_agree(frame, size):
    df = frame("n int, code int", [(1, 2), (2, -1), (3, None)])
    mapping = {str(code): f"name{code}" for code in range(size)}
    assert_rows(
        joins.map_values(df, "CODE", mapping), [(1, "name2"), (2, None), (3, None)]
    )


@pytest.mark.parametrize(
    "mapping, result_type, results",
    [
        ({"7": 9, "007": 1, 8: 2}, "int", [9, 2]),
        ({"007": None, 7: 2**40, "8": 1}, "bigint", [2**40, 1]),
        ({7: 0.5, "8": 1}, "double", [0.5, 1.0]),
        ({"7": "z", "007": "a", "8": 1, "seven": "x"}, "string", ["z", "1"]),
    ],
)
def test_inline_mapping_matches_lookup_join(frame, mapping, result_type, results):
    df = frame("code int", [(7,), (8,), (9,), (None,)])
    for size in (joins.MAX_INLINE_MAPPING, joins.MAX_INLINE_MAPPING + 1):
        mapped_df = joins.map_values(
            df,
            "code",
            mapping | dict.fromkeys(range(100, 100 + size - len(mapping)), 0),
        )
        assert mapped_df.dtypes == [("code", result_type)]
        assert_rows(mapped_df, zip([*results, None, None]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(frame, narrow_lanes, how):
    rng = random.Random(1)

    def generate_skewed_rows(*hot_keys):
        return [
            (rng.choice([*hot_keys, None, rng.randrange(40)]), "x", rng.randrange(3))
            for _ in range(250)
        ]

    left = frame(
        "k int, k2 string, l int", [*generate_skewed_rows(100, 101, 103), (102, "x", 0)]
    )
    right = frame(
        "k int, k2 string, r int", [*generate_skewed_rows(100, 102, 104), (101, "x", 0)]
    )
    joined_df = skew_join(left, right, ["k", "k2"], how)
    expected_df = left.join(right, ["k", "k2"], how)
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, expected_df.collect())


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_distributes_hot_key_across_partitions(spark, no_broadcast, hot_side):
    skewed_df = spark.range(300_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    keys_df = spark.range(300_000).toDF("k")
    sides = (skewed_df, keys_df) if hot_side == "left" else (keys_df, skewed_df)
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        counts_df = (
            skew_join(*sides, "k")
            .filter("k + id % 1 = 0")
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 25_000


@pytest.mark.parametrize("words, most_passed", [(skew.SIEVE_WORDS, 101), (8, 2_500)])
def test_bitmap_filter_has_no_false_negatives(
    spark, monkeypatch, no_broadcast, words, most_passed
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    keys_df = spark.range(0, 10_000, 100)
    probe_df = spark.range(10_000).select(col("id").cast("int").alias("K"))
    filtered_df = skew.build_bitmap_filter(keys_df, "id")(probe_df, "k")
    assert "BroadcastHashJoin" in physical_plan(filtered_df)
    assert filtered_df.filter("K % 100 = 0").count() == 100
    assert filtered_df.count() <= most_passed


def test_skew_join_broadcasts_only_small_tables(spark, frame):
    df = spark.range(10).toDF("k")
    assert "_lane" not in physical_plan(skew_join(df, frame("k long", [(1,)]), "k"))
    assert not skew.fits_broadcast(spark.range(10**9))
    with pytest.raises(SpecError):
        skew_join(df, df, "k", "cross")
