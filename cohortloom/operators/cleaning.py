"""Row-by-row projection and cleaning. Nothing here shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when, year
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from cohortloom.errors import SpecError
from cohortloom.functions import dates
from cohortloom.functions.missing import (
    all_not_null,
    is_floating,
    nan_to_null,
    get_column_type,
    get_clean_column,
)
from cohortloom.functions.names import (
    ColumnNames,
    column,
    find_column,
    require_distinct_names,
    resolve_column,
    resolve_columns,
)

DIFFERENCE_LEVELS = (None, "second", "day", "year")


def with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, or replace the one that has this name in any letter case."""
    return df.withColumn(find_column(df.columns, name) or name, value)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order and in that spelling."""
    require_distinct_names(names, "The column list")
    return df.select(
        *[column(resolve_column(df.columns, name)).alias(name) for name in names]
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two can swap names."""
    renamed = {resolve_column(df.columns, old): new for old, new in new_names.items()}
    result = [renamed.get(name, name) for name in df.columns]
    require_distinct_names(result, "The renamed table")
    return df if result == df.columns else df.toDF(*result)


def cast_to_text(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Turn code columns into text, so that numeric and textual code systems can share a column."""
    return df.withColumns(
        {
            name: get_clean_column(df, name).cast("string")
            for name in resolve_columns(df.columns, names)
        }
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    floating = [field.name for field in df.schema if is_floating(field.dataType)]
    return (
        df.withColumns({name: nan_to_null(column(name)) for name in floating})
        if floating
        else df
    )


def drop_missing(df: DataFrame, subset: ColumnNames | None = None) -> DataFrame:
    """Drop the rows with a null or NaN in any of ``subset``, or in any column at all."""
    names = df.columns if subset is None else resolve_columns(df.columns, subset)
    return df.filter(all_not_null(get_clean_column(df, name) for name in names))


def fill_missing(df: DataFrame, values: Mapping[str, Any] | Any) -> DataFrame:
    """Fill nulls and NaNs with a constant per column, or with one constant in every column of its kind.

    A column widens to hold its constant: 6.5 makes an integer column a double, and text makes it text.
    """
    if not isinstance(values, Mapping):
        values = {
            field.name: values
            for field in df.schema
            if isinstance(field.dataType, _fill_type_for(values))
        }
    filled = {
        resolve_column(df.columns, name): _fill_column(
            get_clean_column(df, name), get_column_type(df, name), constant
        )
        for name, constant in values.items()
    }
    return df.withColumns(filled)


def _fill_type_for(constant: Any) -> type[DataType]:
    for python_type, kind in (
        (bool, BooleanType),
        (str, StringType),
        ((int, float), NumericType),
    ):
        if isinstance(constant, python_type):
            return kind
    raise SpecError(f"Cannot fill a whole table with {constant!r}")


def _fill_column(value: Column, data_type: DataType, constant: Any) -> Column:
    if not isinstance(data_type, NumericType) or isinstance(constant, bool):
        return coalesce(value, lit(constant).cast(data_type))
    return coalesce(
        value.cast("string") if isinstance(constant, str) else value, lit(constant)
    )


def replace_sentinel(
    df: DataFrame, sentinel: str, label: str | None, subset: ColumnNames | None = None
) -> DataFrame:
    """Replace cells that are exactly ``sentinel`` in the text columns among ``subset``, or in all of them."""
    names = df.columns if subset is None else resolve_columns(df.columns, subset)
    text = [name for name in names if isinstance(get_column_type(df, name), StringType)]
    return df.withColumns(
        {
            name: when(column(name) == sentinel, label).otherwise(column(name))
            for name in text
        }
    )


def parse_dates(
    df: DataFrame,
    name: str,
    formats: Sequence[str] = dates.ISO_FORMATS,
    *,
    trim: bool = False,
    strict: bool = False,
    status: str | None = None,
) -> DataFrame:
    """Turn a column of date text into timestamps without a zone; a date alone means midnight.

    Unreadable text becomes null, or with ``strict`` fails the query and is shown in the error. ``trim`` ignores
    outer spaces. ``status`` names a column to add that says ``parsed``, ``missing`` or ``bad``.
    """
    text = get_clean_column(df, name).cast("string")
    if dates.is_temporal(get_column_type(df, name)):
        parsed = get_clean_column(df, name).cast("timestamp_ntz")
    else:
        parsed = dates.to_timestamp(F.trim(text) if trim else text, formats)
    outputs = {status: dates.parse_status(text, parsed)} if status else {}
    if strict:
        complaint = concat(lit(f"Unreadable date in column {name}: '"), text, lit("'"))
        parsed = coalesce(parsed, when(F.trim(text) != "", raise_error(complaint)))
    return df.withColumns({resolve_column(df.columns, name): parsed, **outputs})


def add_difference(
    df: DataFrame, name: str, *, start: str, end: str, level: str | None = None
) -> DataFrame:
    """Set ``name`` to ``end`` minus ``start``: a number for numbers, a duration for timestamps.

    The levels ``second`` and ``day`` give the duration as a count, rounded down. ``year`` subtracts calendar
    years and takes a numeric side, such as a birth year, as it is.
    """
    if level not in DIFFERENCE_LEVELS:
        raise SpecError(f"Unknown level {level!r}; the levels are {DIFFERENCE_LEVELS}")
    if text := [
        side
        for side in (start, end)
        if isinstance(get_column_type(df, side), StringType)
    ]:
        raise SpecError(f"Cannot subtract the text in {text}; parse it first")
    temporal = [dates.is_temporal(get_column_type(df, side)) for side in (start, end)]
    sides = [get_clean_column(df, side) for side in (start, end)]
    if level == "year" or (level is None and not any(temporal)):
        earlier, later = (
            year(side) if is_time else side for side, is_time in zip(sides, temporal)
        )
        return with_column(df, name, later - earlier)
    if not all(temporal):
        raise SpecError(
            f"A duration needs two timestamps, but {start!r} or {end!r} is none"
        )
    earlier, later = (side.cast("timestamp_ntz") for side in sides)
    if level is None:
        return with_column(df, name, later - earlier)
    count = (
        dates.whole_seconds_between if level == "second" else dates.whole_days_between
    )
    return with_column(df, name, count(earlier, later))
