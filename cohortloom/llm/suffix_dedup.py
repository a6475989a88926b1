"""Exact deduplication of long passages using a sparse word-level suffix array.

Only suffixes at minimiser positions are sampled, about one in sixteen. Identical windows select the same position, so
every duplicate window contains a sampled suffix whose key (its leading words) occurs more than once. Those suffixes are
sorted by key and following words, and adjacent entries are compared. Each carries enough context on both sides to
extend a match to a full window, so texts are never joined to each other. Longer duplicates are chains of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, pmod, struct, xxhash64

from cohortloom.errors import SpecError
from cohortloom.llm.batches import (
    Batches,
    Columns,
    to_numpy_arrays,
    map_batches,
    map_groups,
    run_bounds,
    slice_batches,
    to_binary,
    to_matrix,
)
from cohortloom.llm.passages import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    Spans,
    remove_spans,
    is_after_first_occurrence,
    spans_at,
)
from cohortloom.llm.tables import (
    DOCUMENT_KEYS,
    prepare_documents,
    filter_texts_by_id,
    prepare_skew_join,
    checkpoint_step,
)
from cohortloom.llm.words import combine, select_minimisers, split_words, window_hashes
from cohortloom.operators.joins import union_tables

# The windows that selected a suffix start between ``nearest`` and ``farthest`` words before it.
SUFFIX_SCHEMA = f"key long, {SPAN_SCHEMA}, nearest int, farthest int"
CONTEXT_SCHEMA = (
    f"{SUFFIX_SCHEMA}, run long, crowded boolean, before binary, after binary"
)
# Context words are encoded as odd 32-bit hashes; 0 is reserved for positions outside the text.
CONTEXT_DTYPE = np.dtype(np.uint32)


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    key_words: int = 28,
    max_sorted: int = 512,
) -> DataFrame:
    """Remove each sequence of ``min_words`` words that occurred earlier, and add ``n_removed_words`` and ``removed``.

    Words must match exactly, but whitespace between them is ignored. Earlier means in a document with a smaller integer
    key, or entirely before it in the same text. Suffixes are grouped by their first ``key_words`` words. A hot key with
    over ``max_sorted`` suffixes is salted into sorted runs of about that size, and the first occurrences from each run
    are deduplicated by aggregation. Neither ``key_words`` nor ``max_sorted`` affects the result.

    All rows are returned. Null texts, short texts and rows with a null key are unchanged. Duplicate rows count as one
    document: they get identical results and are not deduplicated against each other. Texts are never truncated, and
    empty input returns no rows. Results replace columns of the same name, and all other columns pass through.
    """
    if not 0 < key_words < min_words:
        raise SpecError(
            "A suffix's key must have at least one word, and fewer than a passage"
        )
    rows = prepare_documents(docs, key, text)
    texts = rows.filter("id IS NOT NULL").select(*DOCUMENT_KEYS, "text")
    sampled = checkpoint_step(
        map_batches(
            texts, partial(_sample_suffixes, min_words, key_words), SUFFIX_SCHEMA
        ),
        "suffixes",
    )

    suffixes = sampled.filter("key IS NOT NULL")
    duplicate_keys = prepare_skew_join(
        suffixes.groupBy("key").count().filter("count > 1")
    )
    n_runs = ceil(col("count") / max_sorted)
    run_id = xxhash64("key", pmod(F.hash(*SPAN_COLUMNS), n_runs))
    entry = struct(
        "start",
        "key",
        "nearest",
        "farthest",
        run_id.alias("run"),
        (n_runs > 1).alias("crowded"),
    )
    candidates = checkpoint_step(
        suffixes.join(duplicate_keys, "key")
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_set(entry).alias("wanted")),
        "wanted",
    )
    candidate_texts = filter_texts_by_id(texts, candidates).distinct()
    contexts = map_batches(
        candidate_texts.join(candidates, DOCUMENT_KEYS),
        partial(_extract_contexts, key_words, min_words - key_words),
        CONTEXT_SCHEMA,
    )
    matches = checkpoint_step(
        map_groups(
            contexts,
            "run",
            _compare_neighbours,
            f"window long, {SPAN_SCHEMA}",
            ["after"],
        ),
        "matches",
    )

    unresolved = matches.filter("window IS NOT NULL")
    first_occurrences = prepare_skew_join(
        unresolved.groupBy("window").agg(F.min(struct(*SPAN_COLUMNS)).alias("first"))
    )
    cross_run_duplicates = unresolved.join(first_occurrences, "window").filter(
        is_after_first_occurrence(col("first"))
    )
    duplicates = [
        sampled.filter("key IS NULL"),
        matches.filter("window IS NULL"),
        cross_run_duplicates,
    ]
    return remove_spans(
        rows, union_tables(df.select(*SPAN_COLUMNS) for df in duplicates), docs, text
    )


def _sample_suffixes(
    min_words: int, key_words: int, batches: Batches
) -> Iterator[Columns]:
    """Emit the sampled suffixes. Duplicate windows within a batch slice skip sampling and are emitted with a null key.

    This keeps the sample sparse even for periodic text, where every position would otherwise be a minimiser.
    """
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"], fold_case=False)
        starts = words.window_starts(min_words)
        digests = window_hashes(words.hashes, min_words)[starts]
        _, inverse, counts = np.unique(digests, return_inverse=True, return_counts=True)
        duplicate_indices = np.flatnonzero(counts[inverse] > 1)
        windows = spans_at(batch, words, starts[duplicate_indices], min_words)
        repeated = windows.repeats(digests[duplicate_indices])
        duplicate_spans = windows.take(repeated).merged()
        nulls = [None] * len(duplicate_spans.ids)
        yield [nulls, *duplicate_spans, nulls, nulls]

        starts = np.delete(starts, duplicate_indices[repeated])
        minimisers = select_minimisers(words.hashes, starts, min_words, key_words)
        order = np.argsort(minimisers, kind="stable")
        bounds = run_bounds(minimisers[order])
        distances = (minimisers - starts)[order]
        positions = minimisers[order[bounds[:-1]]]
        keys = window_hashes(words.hashes, key_words)[positions].view(np.int64)
        yield [
            keys,
            *spans_at(batch, words, positions, key_words),
            distances[bounds[1:] - 1],
            distances[bounds[:-1]],
        ]


def _extract_contexts(
    key_words: int, reach: int, batches: Batches
) -> Iterator[Columns]:
    """Extract the ``reach`` words before and after each candidate suffix's key, ordered nearest first."""
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"], fold_case=False)
        text_indices = np.repeat(
            np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy()
        )
        starts, keys, *passthrough_cols = batch["wanted"].flatten().flatten()
        positions = words.bounds[text_indices] + starts.to_numpy()
        codes = words.hashes.astype(CONTEXT_DTYPE) | 1
        contexts = []
        for offsets in (-1 - np.arange(reach), key_words + np.arange(reach)):
            indices = positions[:, None] + offsets
            in_bounds = (indices >= words.bounds[text_indices, None]) & (
                indices < words.bounds[text_indices + 1, None]
            )
            contexts.append(to_binary(codes.take(indices, mode="clip") * in_bounds))
        yield [
            keys,
            *spans_at(batch, words, positions, key_words),
            *passthrough_cols,
            *contexts,
        ]


def _compare_neighbours(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    """Extend each sorted suffix's span to cover its windows that have an earlier occurrence in the same run.

    Adjacent suffixes that share ``n_right`` words after the key form a longest common prefix (LCP) interval. Within it,
    suffixes that also share the window's remaining words on the left are occurrences of the same window. A hot key's
    unmatched windows are also emitted, keyed by a hash of their words, as another run may hold an earlier occurrence.
    """
    before, after = (
        to_matrix(batch[side], CONTEXT_DTYPE) for side in ("before", "after")
    )
    lcp = np.concatenate(
        [[0], np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(axis=1)]
    )
    lcp[bounds[:-1]] = -1
    suffixes = Spans(*to_numpy_arrays(batch, *SPAN_COLUMNS))
    keys, nearest, farthest, is_hot_key = to_numpy_arrays(
        batch, "key", "nearest", "farthest", "crowded"
    )
    position_order = suffixes.order()
    starts = suffixes.starts.copy()
    ends = suffixes.ends.copy()
    left_hashes, right_hashes = (
        list(accumulate(side.T, combine, initial=keys.view(np.uint64)))
        for side in (before, after)
    )
    for n_left, n_right in enumerate(range(after.shape[1], -1, -1)):
        rows = position_order[
            ((nearest <= n_left) & (n_left <= farthest))[position_order]
        ]
        intervals = np.cumsum(lcp < n_right, dtype=np.uint64)[rows]
        _, first_indices, inverse = np.unique(
            combine(intervals, left_hashes[n_left][rows]),
            return_index=True,
            return_inverse=True,
        )
        windows = suffixes.take(rows)
        windows = windows._replace(
            starts=windows.starts - n_left, ends=windows.ends + n_right
        )
        is_duplicate = windows.follow(windows.take(first_indices[inverse]))
        matched = rows[is_duplicate]
        is_unresolved = is_hot_key[rows] & ~is_duplicate
        starts[matched], ends[matched] = windows.starts[is_duplicate], np.maximum(
            ends[matched], windows.ends[is_duplicate]
        )
        if is_unresolved.any():
            yield [
                combine(left_hashes[n_left], right_hashes[n_right])[
                    rows[is_unresolved]
                ].view(np.int64),
                *windows.take(is_unresolved),
            ]
    extended = suffixes._replace(starts=starts, ends=ends).take(
        (starts < suffixes.starts) | (ends > suffixes.ends)
    )
    yield [[None] * len(extended.ids), *extended]
