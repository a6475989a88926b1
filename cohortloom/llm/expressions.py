"""Array expression helpers that keep the runtime of pure Spark SQL operators near-linear in text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark re-evaluates expressions inside a lambda per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers.

    Uses a Hillis-Steele (doubling) scan, because appending to an array would take quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, idx: combine(value, coalesce(get(acc, idx - offset), lit(0))),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), floor(log2(greatest(size(items), lit(1)))).cast("int"))
        return aggregate(steps, items, apply_step)

    return let(values, scan)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)
