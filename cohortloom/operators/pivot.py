"""Pivot long-format data (one row per key, code and value) to wide format (one row per key, one column per code)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from cohortloom.errors import SpecError
from cohortloom.functions.missing import (
    all_not_null,
    nulls_last_key,
    get_column_type,
    get_clean_column,
)
from cohortloom.functions.names import (
    ColumnNames,
    as_list,
    column,
    columns,
    quote_identifier,
    require_distinct_names,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.joins import union_tables
from cohortloom.operators.reductions import Reduction, Summary

ORDERED_AGGREGATES = {"first": min_by, "last": max_by}
UNORDERED_AGGREGATES = {"count": count, "mean": avg, "sum": F.sum}
AGGREGATES = sorted(ORDERED_AGGREGATES | UNORDERED_AGGREGATES)

MAX_MATRIX_COLUMNS = 10_000

# Whole-stage codegen is limited to 100 columns, so wider matrices are scanned in column batches.
COLUMNS_PER_SCAN = 70


def filter_codes(df: DataFrame, code: str, codes: Iterable[Any]) -> DataFrame:
    """Filter to rows with one of ``codes``. Codes are cast to the column's type, so ``"007"`` matches the integer 7."""
    return df.filter(
        column(resolve_column(df.columns, code)).isin(
            [_code_literal(df, code, value) for value in codes]
        )
    )


def _code_literal(df: DataFrame, code: str, value: Any) -> Column:
    return lit(value).try_cast(get_column_type(df, code))


def check_aggregates(aggregates: Iterable[str]) -> None:
    if unknown := [name for name in aggregates if name not in AGGREGATES]:
        raise SpecError(
            f"Unknown aggregate {unknown[0]!r}; the aggregates are {AGGREGATES}"
        )


def pivot_reduction(
    df: DataFrame,
    keys: ColumnNames,
    code: str,
    value: str,
    aliases: Mapping[Any, str],
    *,
    agg: ColumnNames = "last",
    sequence: str | None = None,
    order_by: ColumnNames | None = None,
) -> Reduction:
    """Build the reduction used by :func:`pivot`."""
    aggregates = as_list(agg)
    check_aggregates(aggregates)
    require_distinct_names([*as_list(keys), *aliases.values()], "The pivot")
    if not aliases or not aggregates:
        raise SpecError("A pivot needs at least one code and one aggregate")
    fields = [
        column(resolve_column(df.columns, code)).alias("code"),
        get_clean_column(df, value).alias("value"),
    ]
    if any(name in ORDERED_AGGREGATES for name in aggregates):
        fields.append(_ordering_column(df, value, sequence, order_by).alias("order"))

    def build_aggregates(rows: Column) -> dict[str, Column]:
        agg_exprs = {}
        for code_value, alias in aliases.items():
            condition = (rows["code"] == _code_literal(df, code, code_value)) & rows[
                "value"
            ].isNotNull()
            for name in aggregates:
                agg_exprs[alias if len(aggregates) == 1 else f"{alias}_{name}"] = _cell(
                    name, rows, condition
                )
        return agg_exprs

    return Reduction.of(
        filter_codes(df, code, aliases),
        keys,
        Summary(struct(*fields), build_aggregates),
    )


def _ordering_column(
    df: DataFrame, value: str, sequence: str | None, order_by: ColumnNames | None
) -> Column:
    if order_by:
        return nulls_last_key(
            get_clean_column(df, name)
            for name in [*as_list(order_by), sequence or value]
        )
    if sequence:
        return get_clean_column(df, sequence)
    raise SpecError(
        "The aggregates first and last need an order: give sequence or order_by"
    )


def _cell(aggregate: str, rows: Column, condition: Column) -> Column:
    if aggregate in ORDERED_AGGREGATES:
        return ORDERED_AGGREGATES[aggregate](
            rows["value"], when(condition, rows["order"])
        )
    return UNORDERED_AGGREGATES[aggregate](when(condition, rows["value"]))


def pivot(
    df: DataFrame,
    keys: ColumnNames,
    code: str,
    value: str,
    aliases: Mapping[Any, str],
    *,
    agg: ColumnNames = "last",
    sequence: str | None = None,
    order_by: ColumnNames | None = None,
) -> DataFrame:
    """Pivot to one row per non-null key with a listed code and one column per ``{code: alias}``, in a single shuffle.

    Each cell applies ``agg`` (``first``, ``last``, ``count``, ``mean`` or ``sum``) to the non-missing values for
    that key and code. With multiple aggregates, columns are named ``<alias>_<agg>``. Empty cells are null, or 0 for
    a count. Codes with no rows still get a column.

    ``first`` and ``last`` require an ordering. ``sequence`` is the fast path and names a non-null column that uniquely
    orders the rows. ``order_by`` accepts any columns: nulls sort last, and ties are broken by ``sequence`` if given,
    otherwise by value.
    """
    return pivot_reduction(
        df, keys, code, value, aliases, agg=agg, sequence=sequence, order_by=order_by
    ).table()


def matrix_columns(
    codes_df: DataFrame, code: str, name: str, reserved: Iterable[str] = ()
) -> dict[Any, str]:
    """Map each code in a lookup table of codes and names to a unique column name.

    Codes with a missing, duplicate or reserved name get a name with a numeric suffix.
    """
    code_names_df = codes_df.select(
        get_clean_column(codes_df, code), get_clean_column(codes_df, name)
    )
    entries = code_names_df.limit(MAX_MATRIX_COLUMNS + 1).collect()
    if len(entries) > MAX_MATRIX_COLUMNS:
        raise SpecError(
            f"More than {MAX_MATRIX_COLUMNS} codes do not fit one table; keep them in long form"
        )
    name_counts = Counter(
        text.lower() for text in [*reserved, *(label for _, label in entries if label)]
    )
    aliases = {}
    for index, (value, label) in enumerate(
        sorted(entries, key=lambda entry: entry[0]), 1
    ):
        if not label or name_counts[label.lower()] > 1:
            label = f"{label or 'code'}_{index}"
            while name_counts[label.lower()]:
                label += "_"
            name_counts[label.lower()] += 1
        aliases[value] = label
    return aliases


def pivot_matrix(
    df: DataFrame,
    keys: ColumnNames,
    code: str,
    value: str,
    aliases: Mapping[Any, str],
    *,
    sequence: str,
) -> DataFrame:
    """Compute a last-value :func:`pivot`, optimized for hundreds of codes.

    Comparing every row with every code would dominate the runtime at this width, so values are pre-aggregated by key
    and code, at the cost of a second, smaller shuffle. Spark's built-in pivot would buffer a full-width row for every
    key in a task. This keeps a sparse map of non-null cells per key and only expands it in the final projection.
    """
    keys = resolve_columns(df.columns, keys)
    require_distinct_names([*keys, *aliases.values()], "The pivot")
    cell = get_clean_column(df, value)
    last_value = max_by(cell, when(cell.isNotNull(), get_clean_column(df, sequence)))
    filtered_df = df.filter(
        get_clean_column(df, code).isin(list(aliases)) & all_not_null(columns(keys))
    )
    cells_df = filtered_df.groupBy(
        *columns(keys), get_clean_column(df, code).alias("_code")
    ).agg(last_value.alias("_cell"))
    codes = array(*(_code_literal(df, code, code_value) for code_value in aliases))
    positions_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(codes).alias("_place", "_code")
    )
    indexed_df = cells_df.join(broadcast(positions_df), "_code")
    cell_map = map_from_entries(
        collect_list(when(col("_cell").isNotNull(), struct("_place", "_cell")))
    )
    partitioned_df = indexed_df.repartition(*columns(keys)) if keys else indexed_df
    sparse_df = partitioned_df.groupBy(*columns(keys)).agg(cell_map.alias("_cells"))
    wide_df = sparse_df.select(
        *columns(keys), *(col("_cells")[position] for position in range(len(aliases)))
    )
    return wide_df.toDF(*keys, *aliases.values())


def unpivot_matrix(
    wide_df: DataFrame,
    keys: ColumnNames,
    code: str,
    value: str,
    aliases: Mapping[Any, str],
) -> DataFrame:
    """Unpivot to long format, with one row per non-null cell labeled with its column's code."""
    keys = columns(resolve_columns(wide_df.columns, keys))
    if not aliases:
        return wide_df.select(*keys, lit("").alias(code), lit(0.0).alias(value)).limit(
            0
        )

    def unpivot_batch(codes: list[Any]) -> DataFrame:
        cells = expr(
            f"array({', '.join(quote_identifier(aliases[code_value]) for code_value in codes)})"
        )
        long_df = wide_df.select(
            *keys, posexplode(cells).alias("_place", value)
        ).filter(column(value).isNotNull())
        return long_df.select(
            *keys, get(lit(codes), "_place").alias(code), column(value)
        )

    all_codes = list(aliases)
    return union_tables(
        unpivot_batch(all_codes[start : start + COLUMNS_PER_SCAN])
        for start in range(0, len(all_codes), COLUMNS_PER_SCAN)
    )
