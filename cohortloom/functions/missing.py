"""Missing-value handling. NaN is always treated as missing, although Spark sorts it above all numbers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnotnull, lit, struct, when
from pyspark.sql.types import DataType, DoubleType, FloatType

from cohortloom.functions.names import column, resolve_column


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``. Nulls are preserved, unlike with ``least`` and ``greatest``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def all_not_null(values: Iterable[Column]) -> Column:
    conditions = [isnotnull(value) for value in values]
    return reduce(and_, conditions) if conditions else lit(True)


def get_column_type(df: DataFrame, name: str) -> DataType:
    return df.schema[resolve_column(df.columns, name)].dataType


def get_clean_column(df: DataFrame, name: str) -> Column:
    """Look up a column of ``df`` case-insensitively and replace NaN with null."""
    value = column(resolve_column(df.columns, name))
    return nan_to_null(value) if is_floating(get_column_type(df, name)) else value


def nulls_last_key(values: Iterable[Column]) -> Column:
    """Build a non-null struct sort key (ascending, nulls last) that stores ``values`` in ``value_<n>`` fields."""
    fields = []
    for index, value in enumerate(values):
        fields += [
            value.isNull().alias(f"missing_{index}"),
            value.alias(f"value_{index}"),
        ]
    return struct(*fields)
