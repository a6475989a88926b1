"""Timezone-naive timestamp expressions. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from cohortloom.errors import SpecError
from cohortloom.functions.flags import first_matching_label
from cohortloom.functions.names import as_list

SECONDS_PER_DAY = 86_400

ISO_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")

# Common unambiguous date formats. Dates like 03/04/2020 are excluded because the day/month order is unclear.
YEAR_FIRST_FORMATS = (
    *ISO_FORMATS,
    "yyyy-M-d[[ ]['T']H:mm[:ss[.SSSSSSSSS]]]",
    "yyyy/M/d[ H:mm[:ss[.SSSSSSSSS]]]",
    "yyyyMMdd",
)

_ISO_FORMAT_REGEXES = dict(
    zip(ISO_FORMATS, (r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", r"\A\d{4}-\d\d-\d\d\z"))
)


def is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def timestamp_ntz_literal(text: str) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(text).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_literal("1970-01-01"))


def to_timestamp(text: Column, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse with the first Spark datetime pattern that matches the entire string, or return null if none does.

    Patterns with a time zone or offset return the time in UTC.
    """
    if not formats:
        raise SpecError("At least one date format is needed")
    return coalesce(*[_parse_format(text, pattern) for pattern in as_list(formats)])


def _parse_format(text: Column, pattern: str) -> Column:
    if pattern in _ISO_FORMAT_REGEXES:
        # A cast is several times faster than a formatter, but lenient, so validate the format with a regex first.
        return when(
            text.rlike(_ISO_FORMAT_REGEXES[pattern]) & ~text.startswith("0000"),
            text.try_cast("timestamp_ntz"),
        )
    if not _has_zone(pattern):
        # Spark's only non-throwing parser returns timezone-aware timestamps. Parse as UTC to avoid DST shifts.
        text = concat(text, lit("|Z"))
        pattern = f"{pattern}'|'X"
    parsed = from_epoch_micros(unix_micros(try_to_timestamp(text, lit(pattern))))
    return when(year(parsed).between(1, 9999), parsed)


def _has_zone(pattern: str) -> bool:
    unquoted = "".join(pattern.split("'")[::2])
    return any(letter in unquoted for letter in "OVXZxz")


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Check whether a non-null, non-blank string failed to parse as a timestamp."""
    return parsed.isNull() & text.isNotNull() & (trim(text) != "")


def parse_status(text: Column, parsed: Column) -> Column:
    """Return ``parsed`` on success, ``bad`` for unparseable strings, or ``missing`` for null or blank strings."""
    return first_matching_label(
        {"parsed": parsed.isNotNull(), "bad": is_unparseable(text, parsed)}, "missing"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference in seconds as an exact decimal, treating every day as 86,400 seconds."""
    return (end - start).cast("interval day to second").cast("decimal(18, 6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    return floor(seconds_between(start, end)).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the signed difference in 24-hour days, rounded down."""
    return floor(whole_seconds_between(start, end) / SECONDS_PER_DAY).cast("int")
