"""Sequence packing of tokenized documents for training, using best-fit bin packing with an optimality check.

The steps are ``cut_pieces``, ``pack_pieces`` and ``assemble_sequences``. The packing step uses only piece lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortloom.errors import SpecError
from cohortloom.functions.names import column
from cohortloom.llm.batches import (
    Batches,
    Columns,
    to_numpy_arrays,
    map_batches,
    map_groups,
    run_bounds,
    slice_batches,
)
from cohortloom.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from cohortloom.llm.bpe import ENCODING_BYTES, ID_TYPE, TextEncoder
from cohortloom.llm.tables import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    checkpoint_step,
)

PLACEMENT_SCHEMA = "serial long, length long, sequence_id long, offset long, full boolean, certified boolean"


def cut_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only those longer than ``capacity`` into pieces of that length.

    Returns ``key``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit); other columns
    are dropped. A null or blank text gives one piece containing only ``end_id``. Every row is processed, including
    duplicates and rows with a null key.
    """
    encoder = TextEncoder(tokenizer)
    end_token_bytes = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize
    rows = docs.select(
        column(key).alias("id"), column(text).cast("string").alias("text")
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", ENCODING_BYTES):
            pieces = []
            for row_index, ids in enumerate(encoder.encode(batch["text"]).to_pylist()):
                ids += end_token_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // bytes_per_id, capacity)
                ):
                    piece_bytes = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            len(piece_bytes) // bytes_per_id,
                            piece_bytes,
                        )
                    )
            row_indices, *values = zip(*pieces, strict=True)
            yield [batch["id"].take(pa.array(row_indices)), *values]

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(rows, tokenize_and_split, schema).withColumnRenamed("id", key)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    length: str = "length",
    partition_size: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, packing all pieces contiguously into few sequences of ``capacity`` tokens.

    Pieces are hashed into partitions of about ``partition_size``, each packed with best-fit decreasing. If a
    partition's sequence count reaches the lower bound, it is optimal and its pieces are marked ``certified``. The
    other partitions keep their full sequences, and the rest are repartitioned and repacked. A new packing is accepted
    only if it uses fewer sequences. This repeats up to ``exchanges`` times, or until there is no improvement.

    Every row is placed exactly once, including duplicates. Ties in length are broken by input order, so sequence IDs
    depend on the input partitioning. A null length counts as 0, a length outside 0 to ``capacity`` raises
    ``SpecError``, and empty input gives empty output. Output columns overwrite columns of the same name; all others
    pass through.
    """
    length_col = coalesce(column(length).cast("long"), lit(0))
    # Checkpoint the generated row IDs before anything depends on them, so a task retry cannot change them.
    rows = checkpoint_step(
        stash_columns(pieces, serial=monotonically_increasing_id(), length=length_col),
        "pieces",
    )
    n_rows, n_invalid = rows.agg(
        count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise SpecError(f"{n_invalid} pieces have a length outside 0 to {capacity}")

    pending = rows.select("serial", "length", col("serial").alias("sequence_id"))
    finalized = []
    n_pieces = n_sequences = n_rows
    is_movable = ~col("certified") & ~col("full")
    is_first_piece = col("serial") == col("sequence_id")
    for iteration in range(exchanges + 1):
        partition = pmod(
            xxhash64("sequence_id", lit(iteration)),
            lit(max(1, math.ceil(n_pieces / partition_size))),
        )
        partitioned = pending.select(
            partition.alias("partition"), "serial", "length", "sequence_id"
        )
        packed = checkpoint_step(
            map_groups(
                partitioned,
                "partition",
                partial(_repack, capacity),
                PLACEMENT_SCHEMA,
                ["serial"],
            ),
            "placements",
        )
        finalized.append(packed.filter(~is_movable))
        pending = packed.filter(is_movable)
        n_sequences_before = n_sequences
        counts = (
            count_if(is_first_piece),
            count_if(is_movable),
            count_if(is_movable & is_first_piece),
        )
        n_sequences_after, n_pieces, n_sequences = packed.agg(*counts).first()
        if not n_pieces or n_sequences_after == n_sequences_before:
            break

    placements = reduce(DataFrame.unionByName, finalized, pending).drop("length")
    results = {name: col(name) for name in ("sequence_id", "offset", "certified")}
    return restore_columns(
        rows.join(broadcast_if_small(placements, n_rows), "serial"), pieces, results
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids``, and its pieces' start ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return parts.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _repack(
    capacity: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Repack each partition unless its current packing has fewer sequences. A sequence's ID is its first ``serial``."""
    for start, end in pairwise(bounds):
        row_ids, lengths, bins = to_numpy_arrays(
            batch.slice(start, end - start), "serial", "length", "sequence_id"
        )
        new_bins = best_fit_decreasing(lengths, capacity)
        if new_bins.max() < len(np.unique(bins)):
            bins = new_bins
        order = np.argsort(bins, kind="stable")
        row_ids = row_ids[order]
        lengths = lengths[order]
        bin_bounds = run_bounds(bins[order])
        bin_starts = np.repeat(bin_bounds[:-1], np.diff(bin_bounds))
        offsets = np.cumsum(lengths) - lengths
        is_full = np.repeat(
            np.add.reduceat(lengths, bin_bounds[:-1]) == capacity, np.diff(bin_bounds)
        )
        is_certified = len(bin_bounds) - 1 <= max(
            1, bin_count_lower_bound(lengths, capacity)
        )
        yield [
            row_ids,
            lengths,
            row_ids[bin_starts],
            offsets - offsets[bin_starts],
            is_full,
            np.full(len(row_ids), is_certified),
        ]
