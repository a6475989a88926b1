"""Table joins, unions and dictionary lookups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by
from pyspark.sql.types import DataType, StringType

from cohortloom.functions.flags import exceeds, first_matching_label, recode_values
from cohortloom.functions.missing import get_column_type, get_clean_column
from cohortloom.functions.names import (
    ColumnNames,
    as_list,
    column,
    columns,
    find_column,
    require_distinct_names,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.cleaning import (
    cast_to_text,
    drop_missing,
    rename_columns,
    select_columns,
    with_column,
)
from cohortloom.operators.reductions import Reduction, as_table, max_value
from cohortloom.operators.skew import skew_join

MAX_INLINE_MAPPING = 64


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def resolve_joined_names(
    tables: Mapping[str, Sequence[str]], keys: ColumnNames
) -> dict[str, dict[str, str]]:
    """Map each table's non-key columns to their names after a join, using ``<table>__<column>`` on a collision."""
    keys = as_list(keys)
    used_names = list(keys)
    renames = {}
    for label, table_cols in tables.items():
        renames[label] = {
            name: f"{label}__{name}" if find_column(used_names, name) else name
            for name in table_cols
            if not find_column(keys, name)
        }
        used_names += renames[label].values()
    require_distinct_names(used_names, "The joined table")
    return renames


def _align_for_join(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Rename colliding columns and cast join keys to compatible types.

    Spark would otherwise compare string and numeric keys as numbers, so 007 would match 7.
    """
    renames = resolve_joined_names(
        {label: table.columns for label, table in tables.items()}, keys
    )
    aligned = {
        label: rename_columns(table, renames[label] | dict(zip(keys, keys)))
        for label, table in tables.items()
    }
    for key in keys:
        if (
            len(
                {
                    isinstance(get_column_type(table, key), StringType)
                    for table in tables.values()
                }
            )
            > 1
        ):
            aligned = {
                label: cast_to_text(table, key) for label, table in aligned.items()
            }
    return aligned


def join_sequentially(
    tables: Mapping[str, DataFrame], key: str, repeating: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return the result of each step of :func:`join_on_entity` in order, keyed by the table joined in that step."""
    aligned = _align_for_join(tables, [key])
    last_label, *other_labels = aligned
    steps = {last_label: aligned[last_label]}
    has_duplicate_keys = last_label in repeating
    for label in sorted(other_labels, key=lambda other: other in repeating):
        if label in repeating:
            steps[label] = skew_join(
                steps[last_label],
                aligned[label],
                key,
                unique=None if has_duplicate_keys else "left",
            )
        elif has_duplicate_keys:
            steps[label] = skew_join(
                steps[last_label], aligned[label], key, unique="right"
            )
        else:
            steps[label] = steps[last_label].join(aligned[label], key, "left")
        last_label = label
        has_duplicate_keys = has_duplicate_keys or label in repeating
    output_cols = dict.fromkeys(
        [key, *(name for table in aligned.values() for name in table.columns)]
    )
    return steps | {last_label: steps[last_label].select(*columns(output_cols))}


def join_on_entity(
    tables: Mapping[str, DataFrame], key: str, repeating: Collection[str] = ()
) -> DataFrame:
    """Left-join named tables onto the first on ``key`` only. The first table determines the entities in the result.

    A colliding column from a later table is renamed to ``<table>__<column>``. Tables are assumed to have one row
    per key unless listed in ``repeating``. Those multiply rows and may be skewed, so they are joined last, with
    their hot keys split.
    """
    *_, joined = join_sequentially(tables, key, repeating).values()
    return joined


def join_natural(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on all shared columns except the entity ``key``, which is taken from the left table.

    Falls back to joining on ``key`` if the tables share no other columns.
    """
    key = resolve_column(left.columns, key)
    join_keys = [
        name
        for name in left.columns
        if name != key and find_column(right.columns, name)
    ] or [key]
    right_only_cols = [
        name for name in right.columns if not find_column(left.columns, name)
    ]
    return skew_join(
        left, select_columns(right, join_keys + right_only_cols), join_keys
    ).select(*columns(left.columns + right_only_cols))


def join_branches(branches: Mapping[str, DataFrame], keys: ColumnNames) -> DataFrame:
    """Full-outer-join named tables on ``keys``. A branch's columns are null for keys it does not contain."""
    keys = as_list(keys)
    branch_dfs = (
        drop_missing(branch, keys)
        for branch in _align_for_join(branches, keys).values()
    )
    return reduce(lambda joined, branch: joined.join(branch, keys, "full"), branch_dfs)


def fan_out(
    df: DataFrame,
    keys: ColumnNames,
    branches: Mapping[str, Callable[[DataFrame], DataFrame | Reduction]],
) -> DataFrame:
    """Apply independent reductions to one table and combine the results, keeping keys present in any of them."""
    return as_table(
        combine_branches(
            df, keys, {label: branch(df) for label, branch in branches.items()}
        )
    )


def combine_branches(
    df: DataFrame, keys: ColumnNames, results: Mapping[str, DataFrame | Reduction]
) -> DataFrame | Reduction:
    """Combine the results of several branches of ``df`` on ``keys``."""
    keys = resolve_columns(df.columns, keys)
    if all(
        isinstance(result, Reduction) and result.rows is df and result.keys == keys
        for result in results.values()
    ):
        # Aggregations over the same rows need no join: one scan and one shuffle compute them all.
        combined = Reduction(
            df,
            keys,
            [summary for result in results.values() for summary in result.summaries],
        )
        if len({name.lower() for name in combined.names}) == len(combined.names):
            return combined
    return join_branches(
        {label: as_table(result) for label, result in results.items()}, keys
    )


def coalesce_tables(
    entities: DataFrame,
    candidates: Mapping[str, DataFrame],
    key: str,
    name: str,
    *,
    origin: str | None = None,
) -> DataFrame:
    """Add column ``name`` with each entity's first non-missing value from ``candidates`` (each one row per key).

    If ``origin`` is set, add a column of that name identifying the source table.
    """
    key = resolve_column(entities.columns, key)
    joined, values = entities, {}
    for label, table in candidates.items():
        candidate_df = table.select(
            get_clean_column(table, key).alias(key),
            get_clean_column(table, name).alias(f"_from_{label}"),
        )
        joined, values[label] = joined.join(candidate_df, key, "left"), column(
            f"_from_{label}"
        )
    new_cols = [coalesce(*values.values()).alias(name)]
    if origin:
        new_cols.append(
            first_matching_label(
                {label: value.isNotNull() for label, value in values.items()}
            ).alias(origin)
        )
    return joined.select(*columns(entities.columns), *new_cols)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    code: str,
    fields: ColumnNames,
    how: str = "left",
) -> DataFrame:
    """Join ``fields`` from a lookup table of any size, unique on ``code``. ``how="inner"`` drops unmatched rows."""
    code = resolve_column(df.columns, code)
    joined = skew_join(
        df,
        select_columns(lookup_df, [code, *as_list(fields)]),
        code,
        how,
        unique="right",
    )
    return joined.select(*columns([*df.columns, *as_list(fields)]))


def map_values(df: DataFrame, name: str, mapping: Mapping[Any, Any]) -> DataFrame:
    """Replace a column's values using ``mapping``. Unmapped and missing values become null.

    Keys are cast to the column's type; if they then collide, the first with a non-null target is used. The result is
    a string if any target is, and otherwise the narrowest type that fits all targets. Large mappings use an equivalent join.
    """
    name, data_type = resolve_column(df.columns, name), get_column_type(df, name)
    mapping = {
        old: new for old, new in mapping.items() if old is not None and new is not None
    }
    target_type = _common_type(df, mapping.values()) if mapping else data_type
    if len(mapping) <= MAX_INLINE_MAPPING:
        targets = {old: lit(new).cast(target_type) for old, new in mapping.items()}
        return with_column(
            df, name, recode_values(get_clean_column(df, name), targets, data_type)
        )
    entries_by_type = defaultdict(list)
    for index, (old, new) in enumerate(mapping.items()):
        entries_by_type[type(old), type(new)].append(
            {"place": index, "old": old, "new": new}
        )
    casts = {"old": col("old").try_cast(data_type), "new": col("new").cast(target_type)}
    tables = map(pa.Table.from_pylist, entries_by_type.values())
    mapping_df = union_tables(
        df.sparkSession.createDataFrame(table).withColumns(casts) for table in tables
    )
    lookup_df = mapping_df.groupBy(get_clean_column(mapping_df, "old").alias(name)).agg(
        min_by("new", "place").alias("_recoded")
    )
    return with_column(
        look_up(df, lookup_df, name, "_recoded"), name, col("_recoded")
    ).drop("_recoded")


def _common_type(df: DataFrame, values: Collection[Any]) -> DataType:
    if any(isinstance(value, str) for value in values):
        return StringType()
    # Integer types vary in width, and decimal types in both precision and scale.
    representatives = {
        (
            type(value),
            value.as_tuple().exponent if isinstance(value, Decimal) else 0,
        ): value
        for value in values
    }
    return (
        df.select(
            coalesce(*map(lit, [*representatives.values(), min(values), max(values)]))
        )
        .schema[0]
        .dataType
    )


def flag_above_limit(
    df: DataFrame,
    limits: DataFrame,
    keys: ColumnNames,
    *,
    code: str,
    value: str,
    limit: str,
    name: str,
) -> DataFrame:
    """For each key and each code in ``limits``, flag whether any value is strictly above that code's ``limit``."""
    group_cols = resolve_columns(df.columns, [*as_list(keys), code])
    max_df = Reduction.of(
        df, group_cols, max_value("_peak", get_clean_column(df, value))
    ).table()
    joined = look_up(max_df, limits, code, limit, "inner")
    return joined.select(
        *columns(group_cols), exceeds(col("_peak"), column(limit)).alias(name)
    )
