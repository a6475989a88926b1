"""Quality filtering with interpretable threshold rules learned from labelled documents.

Metrics and filter decisions are row-level Spark expressions, so they need no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortloom.functions.names import column
from cohortloom.llm.decision_list import Rule, first_matching_rule, learn_decision_list
from cohortloom.llm.expressions import WORD_PATTERN, let, array_sum
from cohortloom.llm.tables import restore_columns, stash_columns

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SHORT_WORD_CHARS = 3
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, training on those that pass the two base rules.

    At most ``max_examples`` labelled documents are sampled by a hash of the key. Labels with a null key or value are
    ignored, as are documents with conflicting labels. Duplicate rows count once. With no examples, returns no rules.
    """
    valid_labels = labels.select(
        column(key).alias("id"), (column(label).cast("int") == 0).alias("bad")
    ).dropna()
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("bad").alias("bad"), F.max("bad").alias("worst"))
        .filter("bad = worst")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        column(key).alias("id"), column(text).cast("string").alias("text")
    )
    metrics = _quality_metrics()
    examples = (
        _with_counts(texts.join(broadcast(sampled_labels), "id"))
        .filter(_base_rejection_reason().isNull())
        .select(
            xxhash64("id").alias("draw"),
            "bad",
            *(value.alias(name) for name, value in metrics.items()),
        )
    )
    sample = (
        examples.distinct().orderBy(*examples.columns).limit(max_examples).collect()
    )
    features = {
        name: np.array([row[name] for row in sample], float) for name in metrics
    }
    return learn_decision_list(features, np.array([row.bad for row in sample], bool))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add full-text counts, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    five-word windows that occur more than once). Two base rules are checked first and set ``base_failed``: fewer than
    ten words, or more than 20% repeated words.

    Null or blank texts have all counts 0 and fail. Rows are evaluated independently, so duplicates are preserved and
    empty input returns no rows. A value exactly at a base threshold passes. Result columns replace existing columns of
    the same name, and all other columns pass through.
    """
    counts_df = _with_counts(stash_columns(docs, text=column(text).cast("string")))
    reason = coalesce(
        _base_rejection_reason(), first_matching_rule(rules, _quality_metrics())
    )
    decision_cols = {
        "base_failed": _base_rejection_reason().isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return restore_columns(
        counts_df,
        docs,
        {**{name: col(name) for name in COUNT_COLUMNS}, **decision_cols},
    )


def _base_rejection_reason() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return when(col("n_words") < MIN_WORDS, "too few words").when(
        is_repetitive, "too many repeated words"
    )


def _quality_metrics() -> dict[str, Column]:
    """Return the metrics available to rules, as expressions over the count columns."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "non_letter_share": safe_divide("n_non_letters", "word_chars"),
        "short_word_share": safe_divide("n_short_words", "n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "repeated_line_share": safe_divide("n_dup_lines", "n_lines"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "word_count": col("n_words"),
    }


def _with_counts(df: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(SYMBOL_PATTERN),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\x20\x09-\x0D]"),
            "n_short_words": size(
                F.filter(words, lambda word: length(word) <= SHORT_WORD_CHARS)
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS,
                let(_window_hashes(words), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # The generator blocks predicate pushdown, so filtering on the result does not recompute the counts per condition.
    return df.select(
        "*",
        inline(
            array(
                let(
                    all_words,
                    lambda words: let(
                        all_lines, lambda lines: build_counts(words, lines)
                    ),
                )
            )
        ),
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash for each sliding window of ``WINDOW_WORDS`` words."""
    n_windows = size(words) - WINDOW_WORDS + 1
    windows = arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(WINDOW_WORDS))
    )
    return transform(windows, lambda window: xxhash64(window))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the hashes and comparing adjacent entries."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (item.window == get(sorted_windows, i - 1).window) | (
                item.window == get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
            )
        )

    indexed = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
