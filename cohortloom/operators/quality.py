"""Data quality checks for records that a build drops, duplicates or changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortloom.errors import RepeatedKeyError, SpecError
from cohortloom.functions.flags import exceeds, first_matching_label
from cohortloom.functions.missing import get_clean_column
from cohortloom.functions.names import (
    ColumnNames,
    column,
    columns,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.cleaning import drop_missing, nans_to_nulls
from cohortloom.operators.joins import union_tables
from cohortloom.operators.skew import skew_join

EXAMPLES_IN_ERROR = 5
IS_OLD = "_is_old"


def find_duplicate_keys(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their row counts as ``n_rows``."""
    keys = resolve_columns(df.columns, keys)
    return (
        drop_missing(df, keys)
        .groupBy(*columns(keys))
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def require_unique(df: DataFrame, keys: ColumnNames, label: str) -> None:
    """Raise ``RepeatedKeyError`` with a few examples if there are duplicate keys."""
    if duplicates := find_duplicate_keys(df, keys).take(EXAMPLES_IN_ERROR):
        examples = [row.asDict() for row in duplicates]
        raise RepeatedKeyError(
            f"{label} repeats keys, such as {examples}; reduce it or set allow_repeats"
        )


def audit_repeated_values(
    df: DataFrame, key: str, code: str, value: str, threshold: int = 2
) -> DataFrame:
    """Count each code's pivot cells (``n_cells``) and those with more than ``threshold`` values (``n_repeated``)."""
    cell_keys = resolve_columns(df.columns, [key, code])
    cell_sizes_df = (
        drop_missing(df, cell_keys)
        .groupBy(*columns(cell_keys))
        .agg(count(get_clean_column(df, value)).alias("_size"))
    )
    repeated_count = F.sum(exceeds(col("_size"), threshold))
    return cell_sizes_df.groupBy(column(cell_keys[1])).agg(
        count("*").alias("n_cells"), repeated_count.alias("n_repeated")
    )


def source_quality(
    sources: Mapping[str, DataFrame], entities_df: DataFrame, key: str
) -> DataFrame:
    """Report total, null-key, orphan and duplicate row counts and entity coverage for each source."""
    row_count_dfs = [
        nans_to_nulls(df)
        .groupBy(*columns(df.columns))
        .agg(count("*").alias("_copies"))
        .select(
            get_clean_column(df, key).alias("_key"),
            lit(index).alias("_source"),
            "_copies",
        )
        for index, df in enumerate(sources.values())
    ]
    source_counts = [
        when(col("_source") == index, col("_copies")) for index in range(len(sources))
    ]
    key_stats_df = (
        union_tables(
            [
                *row_count_dfs,
                entities_df.select(get_clean_column(entities_df, key).alias("_key")),
            ]
        )
        .groupBy("_key")
        .agg(
            bool_or(col("_source").isNull() & col("_key").isNotNull()).alias("_known"),
            array(*map(F.sum, source_counts)).alias("_rows"),
            array(*map(count, source_counts)).alias("_distinct"),
        )
    )

    def build_report_row(index: int, label: str) -> Column:
        row_count = col("_rows")[index]
        is_null_key = col("_key").isNull()
        is_known_key = col("_known")
        metrics = {
            "n_rows": row_count,
            "null_key_rows": when(is_null_key, row_count),
            "orphan_rows": when(~is_null_key & ~is_known_key, row_count),
            "repeated_rows": row_count - col("_distinct")[index],
            "entities_covered": when(is_known_key & row_count.isNotNull(), 1),
        }
        totals = (
            zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()
        )
        return struct(lit(label).alias("source"), *totals)

    report_rows = array(
        *(build_report_row(index, label) for index, label in enumerate(sources))
    )
    return key_stats_df.agg(report_rows.alias("lines")).select(inline("lines"))


def unmapped_values(
    df: DataFrame, key: str, name: str, known_values: DataFrame | Iterable[str]
) -> DataFrame:
    """Return each non-null ``value`` of a column that is not in ``known_values``, with ``n_rows`` and ``n_entities``.

    ``known_values`` is either an iterable of values or a lookup table with a column of the same name.
    """
    values_df = df.select(
        get_clean_column(df, name).alias("value"),
        get_clean_column(df, key).alias("_key"),
    ).filter("value IS NOT NULL")
    if isinstance(known_values, DataFrame):
        unmapped_df = skew_join(
            values_df,
            known_values.select(get_clean_column(known_values, name).alias("value")),
            "value",
            "left_anti",
        )
    else:
        unmapped_df = values_df.filter(~col("value").isin(list(known_values)))
    return unmapped_df.groupBy("value").agg(
        count("*").alias("n_rows"), count_distinct("_key").alias("n_entities")
    )


def attrition(
    df: DataFrame, exclusions: Mapping[str, Column], count_col: str = "n_rows"
) -> DataFrame:
    """Count rows by ``outcome``: the name of the first matching exclusion, or ``kept`` if none matches."""
    outcomes_df = df.select(first_matching_label(exclusions, "kept").alias("outcome"))
    report_rows = [
        struct(
            lit(outcome).alias("outcome"),
            count_if(col("outcome") == outcome).alias(count_col),
        )
        for outcome in [*exclusions, "kept"]
    ]
    return outcomes_df.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def compare_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two builds of a table with one row per key.

    ``change`` is ``insert``, ``delete`` or ``update``. For updates, ``changed_columns`` is a sorted, comma-separated
    list of the lowercase names of the columns that differ. Comparisons are null-safe.
    """
    if sorted(map(str.lower, old_df.columns)) != sorted(map(str.lower, new_df.columns)):
        raise SpecError(
            f"Cannot compare tables with the columns {old_df.columns} and {new_df.columns}"
        )
    return compare_builds(
        union_tables(
            [
                new_df.withColumn(IS_OLD, lit(False)),
                old_df.withColumn(IS_OLD, lit(True)),
            ]
        ),
        key,
    )


def compare_builds(builds_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`compare_tables`, but for a single table containing both builds, distinguished by ``IS_OLD``."""
    key = resolve_column(builds_df.columns, key)
    features = sorted(
        name.lower() for name in builds_df.columns if name not in (key, IS_OLD)
    )
    row = struct(*[get_clean_column(builds_df, name).alias(name) for name in features])
    before, after = (
        first(when(col(IS_OLD) == is_old, row), ignorenulls=True)
        for is_old in (True, False)
    )
    diff_columns = concat_ws(
        ",", *[when(~before[name].eqNullSafe(after[name]), name) for name in features]
    )
    change_type = first_matching_label(
        {
            "insert": before.isNull(),
            "delete": after.isNull(),
            "update": diff_columns != "",
        }
    )
    changed_columns = when(before.isNotNull() & after.isNotNull(), diff_columns)
    changes_df = builds_df.groupBy(column(key)).agg(
        change_type.alias("change"), changed_columns.alias("changed_columns")
    )
    return changes_df.filter("change IS NOT NULL")
