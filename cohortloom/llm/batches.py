"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.functions.names import column

# Bytes of text to process at a time. Kept small because word-level arrays are about twenty times the size of the text.
SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the plain columns it yields to the types in ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(schema).types
    names = schema.names

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            typed_columns = zip(columns, types, strict=True)
            yield pa.record_batch(
                [
                    v if isinstance(v, pa.Array) else pa.array(v, arrow_type)
                    for v, arrow_type in typed_columns
                ],
                names,
            )

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    ddl: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add the columns declared in ``ddl``, replacing existing columns with the same names.

    ``func`` receives slices of ``input_cols``. The first input must be a string or binary column, and each slice holds
    about ``slice_bytes`` bytes of it.
    """
    added_schema = StructType.fromDDL(ddl)
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in map(str.lower, added_schema.names)
    ]
    input_df = df.select(*map(column, passthrough_cols), *input_cols).toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + len(input_cols)))
    )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, f"c{len(passthrough_cols)}", slice_bytes):
            yield [
                *batch.columns[: len(passthrough_cols)],
                *func(*batch.columns[len(passthrough_cols) :]),
            ]

    return map_batches(
        input_df,
        process_partition,
        StructType(
            input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
        ),
    ).toDF(*passthrough_cols, *added_schema.names)


def slice_batches(
    batches: Batches, text: str, slice_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows into slices with about ``slice_bytes`` (default ``SLICE_BYTES``) of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_bounds(np.cumsum(sizes, dtype=np.int64) // (slice_bytes or SLICE_BYTES))
        ):
            yield batch.slice(start, stop - start)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    ddl: str,
    order_by: Sequence[str] = (),
    text: str | None = None,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups, where group ``i`` is ``bounds[i]:bounds[i + 1]``.

    Unlike ``applyInArrow``, one call processes thousands of small groups. The caller must bound the group size.
    ``key`` must be an integer column without nulls. ``text`` names a column whose byte size limits the batch size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in slice_batches(batches, text) if text else batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            bounds = run_bounds(batch[key].to_numpy())[:-1]
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
            pending_group = batch.slice(bounds[-1])
        if pending_group is not None:
            yield from func(pending_group, np.array([0, pending_group.num_rows]))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by), process_partition, ddl
    )


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to one binary value."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_binary`` into a matrix. Requires at least one row."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)
