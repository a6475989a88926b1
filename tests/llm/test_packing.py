import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom import SpecError
from cohortloom.llm import jobs
from cohortloom.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from cohortloom.llm.bpe import default_tokenizer
from cohortloom.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, sample


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences have no gaps or overlaps and fit the capacity, then return their count."""
    rows = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - rows.length == rows.offset
    ).all() and end_offsets.max() <= capacity
    return rows.sequence_id.nunique()


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_job_packs_all_chunks_into_minimum_number_of_sequences(spark):
    chunks = list(reference_chunks(sample("documents", "doc_id", "text"), 4096))
    packed_df = jobs.packed_documents(spark, data_folder("sf0.01"))
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert validate_and_count_sequences(packed_df, 4096) == math.ceil(
        sum(chunk[3] for chunk in chunks) / 4096
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(frame):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "cat " * 63, "cat " * 64]),
        (3, "one"),
        (None, "no key"),
    ]
    packed_df = pack_pieces(
        cut_pieces(frame(DOCS_SCHEMA, docs), default_tokenizer(), capacity=64),
        capacity=64,
    )
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        reference_chunks(docs, 64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for row in packed_df.collect():
        assert row.offset in sequences[row.sequence_id].offsets
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_exchanging_chunks_between_partitions_reduces_sequence_count(
    frame, many_small_tasks
):
    rng = random.Random(1)
    chunks_df = frame(
        "n int, length int", [(n, rng.randint(150, 700)) for n in range(3000)]
    )
    baseline_df, exchanged_df = (
        pack_pieces(chunks_df, 1000, partition_size=40, exchanges=rounds)
        for rounds in (0, 3)
    )
    assert_rows(exchanged_df.select("n"), zip(range(3000)))
    assert validate_and_count_sequences(
        exchanged_df, 1000
    ) < validate_and_count_sequences(baseline_df, 1000)
    assert (
        0
        < baseline_df.where("certified").count()
        < exchanged_df.where("certified").count()
    )


def test_packing_treats_null_length_as_zero_and_rejects_oversized_chunks(frame):
    assert (
        pack_pieces(frame("length int", [(None,), (10,)]), 10)
        .select("sequence_id")
        .distinct()
        .count()
        == 1
    )
    with pytest.raises(SpecError):
        pack_pieces(frame("length int", [(11,)]), 10)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=7), st.integers(24, 31))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        bin_count_lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_best_fit_selects_tightest_bin_and_lower_bound_exceeds_volume_bound():
    assert best_fit_decreasing(np.array([14, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([80] * 4 + [25] * 4), 100) == 5
