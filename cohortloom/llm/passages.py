"""Detection and removal of duplicate word spans in documents.

A span is ``id``, ``version``, ``start`` and ``end``, in word offsets with an exclusive end. Occurrences are ordered by
id, then by position within the text. A span that overlaps its own first occurrence is not a duplicate, so the first
occurrence of periodic text stays intact.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count_if, sort_array

from cohortloom.llm.batches import Columns, add_columns, to_numpy_arrays, run_bounds
from cohortloom.llm.expressions import WORD_PATTERN
from cohortloom.llm.tables import (
    DOCUMENT_KEYS,
    join_array_column,
    restore_columns,
    checkpoint_step,
    drop_stashed_column,
)
from cohortloom.llm.words import TokenizedTexts

SPAN_SCHEMA = "id long, version int, start int, end int"
SPAN_COLUMNS = [*DOCUMENT_KEYS, "start", "end"]


class Spans(NamedTuple):
    ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> Spans:
        return self._make(values[indices] for values in self)

    def order(self) -> np.ndarray:
        return np.lexsort((self.starts, self.versions, self.ids))

    def follow(self, first_spans: Spans) -> np.ndarray:
        """Return a mask of the duplicate spans, given the first occurrence of each."""
        return (
            (self.ids != first_spans.ids)
            | (self.versions != first_spans.versions)
            | (self.starts >= first_spans.ends)
        )

    def repeats(self, digests: np.ndarray) -> np.ndarray:
        """Return a mask of the spans that duplicate an earlier span in this collection, given their content hashes."""
        order = np.lexsort((self.starts, self.versions, self.ids, digests))
        bounds = run_bounds(digests[order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
        return self.follow(self.take(first_indices))

    def merged(self) -> Spans:
        """Merge consecutive spans that overlap or are adjacent. All spans must have the same length."""
        continues_run = (self.ids[1:] == self.ids[:-1]) & (
            self.versions[1:] == self.versions[:-1]
        )
        continues_run &= (self.starts[:-1] <= self.starts[1:]) & (
            self.starts[1:] <= self.ends[:-1]
        )
        bounds = run_bounds(
            np.cumsum(np.concatenate([[False], ~continues_run]))[: len(self.ids)]
        )
        return self.take(bounds[:-1])._replace(ends=self.ends[bounds[1:] - 1])


def spans_at(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    positions: np.ndarray,
    lengths: np.ndarray | int,
) -> Spans:
    row_indices, starts = words.locate(positions)
    return Spans(
        *(values[row_indices] for values in to_numpy_arrays(batch, *DOCUMENT_KEYS)),
        starts,
        starts + lengths,
    )


def is_after_first_occurrence(first_span: Column) -> Column:
    """Return whether a row's span is a duplicate, given the ``SPAN_COLUMNS`` struct of its first occurrence."""
    return (
        (col("id") != first_span.id)
        | (col("version") != first_span.version)
        | (col("start") >= first_span.end)
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans within each document, and compute ``aggregates`` over each merged group."""
    window_spec = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("apart", col("start") > max_previous_end)
        .withColumn(
            "run",
            count_if("apart").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEYS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )


def remove_spans(
    rows: DataFrame, spans: DataFrame, docs: DataFrame, text: str
) -> DataFrame:
    """Return ``docs`` with ``spans`` removed from ``text``, adding ``n_removed_words`` and ``removed``.

    ``removed`` lists the removed ranges as code point offsets into the original text, with an exclusive end. The
    whitespace on whichever side of a removed span has more line breaks is kept.
    """
    sorted_spans = sort_array(collect_list(array("start", "end")))
    spans_by_document = (
        merge_spans(spans.select(*SPAN_COLUMNS))
        .groupBy(*DOCUMENT_KEYS)
        .agg(sorted_spans.alias("cuts"))
    )
    rows_with_spans = join_array_column(
        drop_stashed_column(rows, docs, text),
        checkpoint_step(spans_by_document, "cuts"),
        "cuts",
    )
    output_schema = "text string, n_removed_words long, removed array<struct<start: long, end: long>>"
    cleaned = add_columns(
        rows_with_spans,
        [col("text"), col("cuts")],
        _remove_spans_from_texts,
        output_schema,
    )
    results = {
        text: col("text"),
        "n_removed_words": col("n_removed_words"),
        "removed": col("removed"),
    }
    return restore_columns(cleaned, docs, results)


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> Columns:
    inputs = zip(texts.to_pylist(), cuts.to_pylist(), strict=True)
    return list(
        zip(
            *(_cut(text, spans) if spans else (text, 0, []) for text, spans in inputs),
            strict=True,
        )
    )


def _cut(text: str, cuts: list[list[int]]) -> tuple[str, int, list[tuple[int, int]]]:
    # Whitespace and words alternate: word ``i`` is at index ``2 * i + 1``.
    parts = re.split(f"({WORD_PATTERN})", text)
    end_offsets = np.cumsum(list(map(len, parts)))
    for start, end in reversed(cuts):
        before, after = parts[2 * start], parts[2 * end]
        at_text_boundary = start == 0 or 2 * end + 1 == len(end_offsets)
        parts[2 * start : 2 * end + 1] = [
            (
                ""
                if at_text_boundary
                else max(before, after, key=lambda separator: separator.count("\n"))
            )
        ]
    removed = [
        (int(end_offsets[2 * start]), int(end_offsets[2 * end - 1]))
        for start, end in cuts
    ]
    return "".join(parts), sum(end - start for start, end in cuts), removed
