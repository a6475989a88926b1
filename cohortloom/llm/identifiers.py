"""Spark expressions for pattern-based detection and redaction of identifiers.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from cohortloom.llm.expressions import let, prefix_scan, array_sum

BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class IdentifierFormat(NamedTuple):
    """An identifier type, defined by a cheap prefilter on the whole text, a regex, and a validator for each match."""

    possible: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, reverse_idx: Column) -> Column:
        return let(
            digit.cast("int") * (reverse_idx % 2 + 1),
            lambda term: when(term > 9, term - 9).otherwise(term),
        )

    checksum = array_sum(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    )
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers do not change the matches. They keep Java's regex engine linear and prevent
# stack overflows on long character runs.
IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": IdentifierFormat(
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ip_address,
    ),
    "card": IdentifierFormat(
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
    ),
    "phone": IdentifierFormat(
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


def span(kind: str, match: Column) -> Column:
    return struct(
        lit(kind).alias("kind"), match.start.alias("start"), match.end.alias("end")
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``value``, ``start``, ``end``, ``before`` and ``after``.

    ``before`` and ``after`` hold the surrounding text, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, idx: Column) -> Column:
            start = end - length(values[idx])
            fields = {
                "value": values[idx],
                "start": start,
                "end": end,
                "before": gaps[idx],
                "after": gaps[idx + 1],
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        segment_lengths = transform(
            values, lambda value, idx: length(gaps[idx]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_match
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_identifier_spans(text: Column) -> Column:
    """Return the spans of valid matches, in ``IDENTIFIER_FORMATS`` order and then by start. Null text has no spans."""

    def find_spans(kind: str, fmt: IdentifierFormat) -> Column:
        valid = F.filter(
            find_matches(text, fmt.pattern), lambda match: fmt.valid(match.value)
        )
        return when(
            fmt.possible(text), transform(valid, lambda match: span(kind, match))
        ).otherwise(array())

    return concat(*(find_spans(kind, fmt) for kind, fmt in IDENTIFIER_FORMATS.items()))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the earliest one's kind."""

    def replace_spans(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BYTE_ORDER_MARK), chunk), "UTF-32")

        def redact_segment(current_span: Column, idx: Column) -> Column:
            prev_end = coalesce(get(max_ends, idx - 1), lit(0))
            placeholder = concat(lit("["), upper(current_span.kind), lit("]"))
            return when(
                current_span.start >= prev_end,
                concat(slice_text(prev_end, current_span.start), placeholder),
            )

        tail = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), tail)

    def redact_sorted(sorted_spans: Column) -> Column:
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        return let(
            prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: let(
                utf32, lambda encoded: replace_spans(sorted_spans, max_ends, encoded)
            ),
        )

    sortable_spans = transform(
        spans,
        lambda s: struct(*(s[name].alias(name) for name in ("start", "end", "kind"))),
    )
    return when(
        size(spans) > 0, let(sort_array(sortable_spans), redact_sorted)
    ).otherwise(text)
