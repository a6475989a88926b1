import random
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lit,
    spark_partition_id,
    when,
)

from cohortloom.operators.ordering import (
    RunningAggregate,
    number_rows,
    preview,
    add_running_aggregates,
    sort_rows,
)
from tests.helpers import assert_rows, physical_plan, settings


def test_missing_values_sort_last(frame):
    df = frame("v double, n int", [(nan, 2), (inf, 0), (None, 1), (-1.0, 0)])
    assert [row.n for row in sort_rows(df, ["v", "n"]).collect()] == [0, 0, 1, 2]


def test_preview_numbers_top_rows_without_full_sort(spark):
    preview_df = preview(spark.range(1000).select((-col("id")).alias("v")), "v", rows=2)
    assert "TakeOrdered" in physical_plan(preview_df)
    assert_rows(preview_df, [(1, -999), (2, -998)])


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark, frame):
    values = [*range(600), *[300] * 500, *[None] * 100]
    random.Random(2).shuffle(values)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        numbered_df = number_rows(frame("v int", [(value,) for value in values]), "v")
    assert_rows(
        numbered_df,
        enumerate(sorted(values, key=lambda value: (value is None, value)), 1),
    )


@pytest.mark.parametrize(
    "group_sizes", [{}, {"a": 3, None: 2}, {"hot": 3000, None: 900, "a": 3, "b": 1}]
)
def test_running_aggregates_match_window_functions(frame, group_sizes):
    rng = random.Random(3)
    rows = [
        (
            group,
            sort_key,
            rng.choice([None, rng.randrange(-50, 50)]) if n < 200 or n > 900 else None,
        )
        for group, size in group_sizes.items()
        for n, sort_key in enumerate([-inf, *map(float, range(size)), inf, None])
    ]
    df = frame("g string, place double, v int", rows)
    group = Window.partitionBy("g")
    forward = group.orderBy(asc_nulls_last("place"))
    backward = group.orderBy(desc_nulls_first("place"))
    aggregates, expected = {}, {}
    for agg in ("sum", "min", "max"):
        for name, window in ((agg, forward), (f"{agg}_back", backward)):
            aggregates[name] = RunningAggregate(
                agg, col("v"), backward=window is backward
            )
            expected[name] = getattr(F, agg)("v").over(window)
        aggregates[f"{agg}_before"] = RunningAggregate(agg, col("v"), exclusive=True)
        expected[f"{agg}_before"] = getattr(F, agg)("v").over(
            forward.rowsBetween(Window.unboundedPreceding, -1)
        )
    assert_rows(
        add_running_aggregates(df, ["g"], "place", aggregates),
        df.withColumns(expected).collect(),
    )


def test_running_aggregates_distribute_skewed_group_across_partitions(spark):
    df = spark.range(90_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("g"), "id"
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        agg_df = add_running_aggregates(
            df, ["g"], "id", {"n": RunningAggregate("sum", lit(1))}
        )
        stats = (
            agg_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("n").alias("n"))
            .collect()
        )
    assert max(partition.n for partition in stats) == 30_000
    assert max(partition.rows for partition in stats) < 10_000
