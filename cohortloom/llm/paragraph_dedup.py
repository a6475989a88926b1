"""Exact and near-duplicate paragraph removal using MinHash banding.

Line-level matching misses passages that are embedded in a longer line or span several short lines. Each text is
therefore also split into floating paragraphs: overlapping fixed-length word windows with content-defined start
positions. There are several times more windows than lines, so each gets a single band that covers all its words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    lead,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from cohortloom.errors import SpecError
from cohortloom.llm.batches import Batches, Columns, map_batches, slice_batches
from cohortloom.llm.expressions import WORD_PATTERN
from cohortloom.llm.passages import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    Spans,
    remove_spans,
    is_after_first_occurrence,
    merge_spans,
    spans_at,
)
from cohortloom.llm.set_join import (
    SKETCH_SCHEMA,
    Similarity,
    find_similarity_components,
    compute_sketches,
    survival_probability,
)
from cohortloom.llm.tables import (
    DOCUMENT_KEYS,
    broadcast_if_small,
    prepare_documents,
    filter_texts_by_id,
    prepare_skew_join,
    checkpoint_step,
)
from cohortloom.llm.words import (
    TokenizedTexts,
    combine,
    select_minimisers,
    shingle_sets,
    split_words,
    window_hashes,
)

PARAGRAPH_SIMILARITY = Similarity(recall=0.999, tokens=64)
SLICES_PER_COMBINE = 32


def remove_repeated_paragraphs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: Similarity = PARAGRAPH_SIMILARITY,
    min_words: int = 40,
    passage_words: int = 50,
) -> DataFrame:
    """Remove all but the earliest paragraph of each cluster from ``text``, and add ``n_removed_words`` and ``removed``.

    A paragraph is a line of at least ``min_words`` words, or a window of exactly that many. Lines that collide in a
    band match if their full shingle sets reach the similarity threshold, and matches are clustered into connected
    components. Any repeated passage of ``passage_words`` words is detected regardless of position, and removed as far
    as it matches its earliest occurrence. Matching ignores ASCII case and the type of whitespace.

    Occurrences are ordered by integer key, then by position. No rows are dropped. Null texts, short texts and rows
    with a null key are unchanged. Duplicate rows get identical results and are not deduplicated against each other.
    Empty input gives empty output. Output columns overwrite columns of the same name; all others pass through.
    """
    if not similarity.shingle_words <= min_words <= passage_words:
        raise SpecError(
            "A paragraph must be no shorter than a shingle and no longer than a passage"
        )
    rows = prepare_documents(docs, key, text)
    texts = rows.filter("id IS NOT NULL").select(*DOCUMENT_KEYS, "text")
    duplicate_spans = _find_repeated_lines(texts, similarity, min_words).union(
        _find_repeated_floating_paragraphs(texts, min_words, passage_words)
    )
    return remove_spans(rows, duplicate_spans, docs, text)


def tune_bands(similarity: Similarity) -> tuple[int, int]:
    """Return (bands, rows per band) for the most selective banding that reaches the target recall within one sketch.

    The band count accounts for the recall lost when an oversized bucket is split further.
    """
    for n_rows in range(similarity.tokens, 0, -1):
        hit_prob = similarity.threshold**n_rows * survival_probability(
            similarity.threshold
        )
        n_bands = (
            math.ceil(math.log1p(-similarity.recall) / math.log1p(-hit_prob))
            if hit_prob < 1
            else 1
        )
        if n_bands * n_rows <= similarity.tokens:
            return n_bands, n_rows
    raise SpecError(f"No banding reaches the recall of {similarity}; use more tokens")


def _find_repeated_lines(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    n_bands, n_rows = tune_bands(similarity)
    bands = np.arange(n_bands * n_rows).reshape(n_bands, n_rows)

    def sketch_lines(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"], fold_case=True)
            starts = words.line_bounds[:-1]
            lengths = np.diff(words.line_bounds)
            if (is_long := lengths >= min_words).any():
                sets = shingle_sets(
                    words.hashes,
                    starts[is_long],
                    lengths[is_long],
                    similarity.shingle_words,
                )
                yield [
                    *spans_at(batch, words, starts[is_long], lengths[is_long]),
                    *compute_sketches(sets, bands, similarity),
                ]

    lines = checkpoint_step(
        map_batches(texts, sketch_lines, f"{SPAN_SCHEMA}, {SKETCH_SCHEMA}"), "lines"
    )
    representative = F.min(
        struct(struct(*SPAN_COLUMNS).alias("place"), "size", "tokens", "nodes")
    ).alias("first")
    distinct_lines = lines.groupBy("digest").agg(
        representative, count("*").alias("copies")
    )
    sets = checkpoint_step(
        distinct_lines.select(
            col("digest").alias("id"), lit(0).alias("version"), "copies", "first.*"
        ),
        "sets",
    )

    def with_texts(candidates: DataFrame) -> DataFrame:
        spans = sets.join(candidates, "id", "left_semi").select(
            col("id").alias("digest"), "place.*"
        )
        spans_by_document = spans.groupBy(*DOCUMENT_KEYS).agg(
            collect_list(struct("digest", "start", "end")).alias("lines")
        )
        line_text = array_join(
            F.slice("words", col("start") + 1, col("end") - col("start")), " "
        )
        candidate_lines = (
            texts.join(
                broadcast_if_small(spans_by_document, candidates.count()), DOCUMENT_KEYS
            )
            .select(
                regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"), "lines"
            )
            .select("words", inline("lines"))
        )
        return candidates.join(
            candidate_lines.select(
                col("digest").alias("id"), line_text.alias("text")
            ).distinct(),
            "id",
        )

    components = sets.join(
        find_similarity_components(sets, with_texts, similarity), "id", "left"
    ).select(
        col("id").alias("digest"),
        coalesce("component", "id").alias("component"),
        "place",
        "copies",
    )
    first_by_component = components.groupBy("component").agg(
        F.min("place").alias("first"), F.sum("copies").alias("members")
    )
    first_by_digest = components.join(
        prepare_skew_join(first_by_component.filter("members > 1")), "component"
    ).select("digest", "first")
    return (
        lines.join(first_by_digest, "digest")
        .filter(is_after_first_occurrence(col("first")))
        .select(*SPAN_COLUMNS)
    )


def _find_repeated_floating_paragraphs(
    texts: DataFrame, width: int, passage_words: int
) -> DataFrame:
    """Return merged runs of duplicate windows, plus the duplicates that extend just past their boundaries.

    A passage can extend up to ``passage_words - width`` words past its outermost windows. A second pass starts a window
    at every word, but only in those margins and next to the earliest occurrences of the outermost windows.
    """
    margin = passage_words - width

    def select_sparse_starts(
        batch: pa.RecordBatch, words: TokenizedTexts
    ) -> np.ndarray:
        minimiser_starts = select_minimisers(
            words.hashes, words.window_starts(passage_words), passage_words, width
        )
        return np.concatenate(
            [minimiser_starts, words.line_bounds, words.line_bounds - width]
        )

    def select_dense_starts(batch: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["spots"].value_lengths().to_numpy()
        )[:, None]
        starts = (
            words.bounds[row_indices]
            + batch["spots"].flatten().to_numpy()[:, None]
            + np.arange(margin)
        )
        return starts[
            (words.bounds[row_indices] <= starts)
            & (starts < words.bounds[row_indices + 1])
        ]

    def select_boundary(agg_func: Callable[[Column], Column], shift: int) -> Column:
        return agg_func(struct("start", "digest", lit(shift).alias("shift")))

    matches = checkpoint_step(
        _find_digest_matches(texts, select_sparse_starts, width), "paragraphs"
    )
    boundaries_col = array(
        select_boundary(F.min, -margin), select_boundary(F.max, 1)
    ).alias("ends")
    runs = checkpoint_step(
        merge_spans(matches.filter("is_repeat"), boundaries_col), "runs"
    )
    boundaries = runs.select(*DOCUMENT_KEYS, inline("ends")).filter(
        "start > 0 OR shift > 0"
    )
    originals = matches.filter("NOT is_repeat").join(
        boundaries.select("digest", "shift").distinct(), "digest"
    )
    rescan_starts = boundaries.union(originals.select(*boundaries.columns)).groupBy(
        *DOCUMENT_KEYS
    )
    rescan_starts = checkpoint_step(
        rescan_starts.agg(collect_set(col("start") + col("shift")).alias("spots")),
        "spots",
    )
    margin_matches = _find_digest_matches(
        filter_texts_by_id(texts, rescan_starts).join(rescan_starts, DOCUMENT_KEYS),
        select_dense_starts,
        width,
    )
    return runs.select(*SPAN_COLUMNS).union(
        margin_matches.filter("is_repeat").select(*SPAN_COLUMNS)
    )


def _find_digest_matches(
    texts: DataFrame,
    select_starts: Callable[[pa.RecordBatch, TokenizedTexts], np.ndarray],
    width: int,
) -> DataFrame:
    """Return ``digest``, the span columns and ``is_repeat`` for the selected windows that occur more than once.

    Each task flags its local duplicates before the shuffle, so a heavily repeated window cannot skew one partition.
    """

    def hash_windows(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = split_words(batch["text"], fold_case=True)
        starts = words.window_starts(width)
        starts = starts[np.isin(starts, select_starts(batch, words), kind="table")]
        return [
            window_hashes(words.hashes, width)[starts],
            *spans_at(batch, words, starts, width),
        ]

    def flag_local_duplicates(batches: Batches) -> Iterator[Columns]:
        hashed_slices = map(hash_windows, slice_batches(batches, "text"))
        while chunk := list(islice(hashed_slices, SLICES_PER_COMBINE)):
            digests, *fields = map(np.concatenate, zip(*chunk, strict=True))
            ids, versions, starts, _ = (values.astype(np.uint64) for values in fields)
            _, unique_indices = np.unique(
                combine(combine(ids, versions), starts), return_index=True
            )
            digests, spans = digests[unique_indices].view(np.int64), Spans(
                *fields
            ).take(unique_indices)
            is_local_duplicate, order = spans.repeats(digests), spans.order()
            has_duplicate = pc.is_in(
                digests, pa.array(digests[is_local_duplicate])
            ).to_numpy(zero_copy_only=False)
            duplicate_flags = pa.array(
                is_local_duplicate[order], mask=~has_duplicate[order]
            )
            yield [
                *(values[order] for values in (digests, *spans[:3])),
                duplicate_flags,
            ]

    # ``settled`` is null for a window with no duplicate in the same task.
    rows = map_batches(
        texts,
        flag_local_duplicates,
        "digest long, id long, version int, start int, settled boolean",
    )
    rows = rows.withColumn(
        "salt", when(col("settled"), F.hash(*DOCUMENT_KEYS, "start"))
    )
    window_spec = Window.partitionBy("digest", "salt").orderBy(*DOCUMENT_KEYS, "start")
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    first_values = {
        name: first(name).over(running_frame) for name in (*DOCUMENT_KEYS, "start")
    }
    first_span = struct(
        *(first_values[name].alias(name) for name in DOCUMENT_KEYS),
        (first_values["start"] + width).alias("end"),
    )
    return (
        rows.withColumns({"first": first_span, "next": lead("id").over(window_spec)})
        .withColumn(
            "is_repeat",
            col("settled").eqNullSafe(True) | is_after_first_occurrence(col("first")),
        )
        .filter("is_repeat OR settled IS NOT NULL OR next IS NOT NULL")
        .select(
            "digest",
            *DOCUMENT_KEYS,
            "start",
            (col("start") + width).alias("end"),
            "is_repeat",
        )
    )
