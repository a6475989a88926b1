"""Row-level flags and recodings. A flag is 0 or 1 and never null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when
from pyspark.sql.types import DataType

from cohortloom.functions.missing import nan_to_null


def as_flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def code_range(prefix: str, first: int, last: int, digits: int = 2) -> list[str]:
    """Generate codes consisting of a prefix and a zero-padded number from ``first`` to ``last``, inclusive."""
    return [prefix + str(number).zfill(digits) for number in range(first, last + 1)]


def contains_term(text: Column, term: str) -> Column:
    """Flag strings that contain ``term`` as a case-insensitive literal substring."""
    return as_flag(lower(text).contains(lower(lit(term))))


def in_codes(code: Column, codes: Iterable[str | int]) -> Column:
    """Flag codes that exactly match one of ``codes`` when compared as strings."""
    return as_flag(code.cast("string").isin([str(candidate) for candidate in codes]))


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Flag values strictly above the threshold. Return 0 if the value or threshold is missing."""
    return as_flag(nan_to_null(value) > nan_to_null(lit(threshold)))


def first_matching_label(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    return coalesce(
        *[when(condition, lit(label)) for label, condition in cases.items()],
        lit(default),
    )


def recode_values(
    value: Column, mapping: Mapping[Any, Any], value_type: DataType | str = "string"
) -> Column:
    """Recode values using a small mapping. Unmapped and missing values become null.

    Mapping keys are cast to ``value_type`` because JSON keys are always strings.
    """
    cases = [
        when(value == lit(old).try_cast(value_type), lit(new))
        for old, new in mapping.items()
    ]
    return coalesce(*cases) if cases else lit(None).cast(value_type)
