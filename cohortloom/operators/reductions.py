"""Aggregations that reduce records to one row per key.

Every reduction uses a fixed-size aggregation buffer. Spark can therefore partially aggregate before the shuffle, a key
with billions of records shuffles only one row per task, and the same definition works for batch and streaming. Struct
and string buffers use sort-based aggregation, in which each task sorts its rows by key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, struct, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from cohortloom.functions.dates import ISO_FORMATS
from cohortloom.functions.flags import contains_term, in_codes, recode_values
from cohortloom.functions.missing import (
    all_not_null,
    is_finite,
    nulls_last_key,
    get_column_type,
    get_clean_column,
)
from cohortloom.functions.names import (
    ColumnNames,
    columns,
    resolve_column,
    resolve_columns,
)
from cohortloom.operators.cleaning import parse_dates


@dataclass(frozen=True, eq=False)
class Summary:
    """A per-row input expression (``contribution``) and a function that builds named aggregates over it (``fold``).

    The aggregates ignore null inputs, so summaries of different tables can share a single aggregation over
    the union of their rows.
    """

    contribution: Column
    fold: Callable[[Column], dict[str, Column]]


@dataclass(frozen=True, eq=False)
class Reduction:
    """A deferred per-key aggregation of ``rows`` that can still be combined with other reductions."""

    rows: DataFrame
    keys: Sequence[str]
    summaries: Sequence[Summary]
    keep_null_keys: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: ColumnNames,
        *summaries: Summary,
        keep_null_keys: bool = False,
    ) -> Reduction:
        return cls(df, resolve_columns(df.columns, keys), summaries, keep_null_keys)

    @cached_property
    def names(self) -> list[str]:
        """The output column names of the summaries."""
        return [
            name
            for summary in self.summaries
            for name in summary.fold(summary.contribution)
        ]

    def is_keyed_by(self, key: str) -> bool:
        """Return whether the result has one row per ``key``."""
        return [name.lower() for name in self.keys] == [key.lower()]

    def table(self) -> DataFrame:
        keys = columns(self.keys)
        df = self.rows if self.keep_null_keys else self.rows.filter(all_not_null(keys))
        summary_exprs = (
            summary.fold(summary.contribution) for summary in self.summaries
        )
        aggregates = [
            value.alias(name)
            for agg_exprs in summary_exprs
            for name, value in agg_exprs.items()
        ]
        return (
            df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else df.select(*keys).distinct()
        )


def as_table(result: DataFrame | Reduction) -> DataFrame:
    return result.table() if isinstance(result, Reduction) else result


def max_value(name: str, value: Column) -> Summary:
    """Build a summary of the maximum non-null value. For a flag, this is whether any row has it set."""
    return Summary(value, lambda values: {name: F.max(values)})


def max_score(
    df: DataFrame, name: str, scores: Mapping[Any, int], null_label: Any = None
) -> Summary:
    """Build a summary of the maximum label score. Nulls are treated as ``null_label``; unmapped labels are ignored."""
    label = coalesce(get_clean_column(df, name), lit(null_label))
    return max_value(
        resolve_column(df.columns, name),
        recode_values(label, scores, get_column_type(df, name)),
    )


def first_non_null(name: str, value: Column, order: Column) -> Summary:
    """Build a summary of the first non-null value by ``order`` (nulls last), breaking ties by the smallest value."""
    sort_key = when(value.isNotNull(), nulls_last_key([order, value]))
    return Summary(sort_key, lambda rows: {name: F.min(rows)["value_1"]})


def first_row_reduction(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> Reduction:
    """Build the reduction used by :func:`keep_first`."""
    keys = resolve_columns(df.columns, keys)
    value_cols = [name for name in df.columns if name not in keys]
    order_by_cols = [
        name for name in resolve_columns(df.columns, order_by) if name not in keys
    ]
    sort_cols = order_by_cols + [
        name
        for name in value_cols
        if name not in order_by_cols and _is_orderable(get_column_type(df, name))
    ]
    unorderable_cols = [name for name in value_cols if name not in sort_cols]
    if len(sort_cols) == 1 and not unorderable_cols:
        # A plain min runs as a hash aggregate, whereas a min over structs needs a sort aggregate.
        summary = Summary(
            get_clean_column(df, sort_cols[0]),
            lambda values: {sort_cols[0]: F.min(values)},
        )
    else:
        sort_key = nulls_last_key(get_clean_column(df, name) for name in sort_cols)

        def build_aggregates(rows: Column) -> dict[str, Column]:
            # The minimum sort key contains all of the first row's values except the unorderable columns.
            agg_exprs = {
                name: F.min(rows["_rank"])[f"value_{index}"]
                for index, name in enumerate(sort_cols)
            }
            agg_exprs |= {
                name: min_by(rows[name], rows["_rank"]) for name in unorderable_cols
            }
            return {name: agg_exprs[name] for name in value_cols}

        summary = Summary(
            struct(sort_key.alias("_rank"), *columns(unorderable_cols)),
            build_aggregates,
        )
    return Reduction.of(df, keys, summary, keep_null_keys=True)


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def keep_first(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order with missing values last.

    Ties are broken by the remaining columns from left to right, so the result never depends on row order. Rows with
    a null key form their own group.
    """
    return first_row_reduction(df, keys, order_by).table().select(*columns(df.columns))


def keep_earliest(
    df: DataFrame,
    keys: ColumnNames,
    date_col: str,
    formats: Sequence[str] = ISO_FORMATS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse a date string column and keep the earliest row per key. Unparseable dates sort last."""
    return keep_first(parse_dates(df, date_col, formats, strict=strict), keys, date_col)


def flag_keywords(
    df: DataFrame, keys: ColumnNames, text_col: str, terms: Mapping[str, str]
) -> DataFrame:
    """For each ``{column: term}``, flag the keys with any text containing the term (case-insensitive)."""
    flags = [
        max_value(name, contains_term(get_clean_column(df, text_col), term))
        for name, term in terms.items()
    ]
    return Reduction.of(df, keys, *flags).table()


def flag_codes(
    df: DataFrame,
    keys: ColumnNames,
    code_col: str,
    code_sets: Mapping[str, Iterable[str]],
) -> DataFrame:
    """For each ``{column: codes}``, flag the keys with any row that exactly matches one of the codes."""
    flags = [
        max_value(name, in_codes(get_clean_column(df, code_col), codes))
        for name, codes in code_sets.items()
    ]
    return Reduction.of(df, keys, *flags).table()


def flag_mapped_max(
    df: DataFrame,
    keys: ColumnNames,
    name: str,
    scores: Mapping[Any, int],
    null_label: Any = None,
) -> DataFrame:
    """Map labels to scores and return the maximum per key, or null if none of the key's labels is mapped."""
    return Reduction.of(df, keys, max_score(df, name, scores, null_label)).table()


def first_finite(
    df: DataFrame, keys: ColumnNames, name: str, order_by: str
) -> DataFrame:
    """Return each key's first value that is not null, NaN or infinite, ordered by a non-null sequence column."""
    value = get_clean_column(df, name)
    ordered_value = struct(
        value.alias("value"),
        when(is_finite(value), get_clean_column(df, order_by)).alias("order"),
    )
    summary = Summary(
        ordered_value,
        lambda rows: {
            resolve_column(df.columns, name): min_by(rows["value"], rows["order"])
        },
    )
    return Reduction.of(df, keys, summary).table()
