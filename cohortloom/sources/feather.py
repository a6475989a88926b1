"""Distributed reader for Feather (Arrow IPC) files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.errors import SpecError
from cohortloom.functions.names import columns, resolve_columns
from cohortloom.sources.arrow_files import feather_batches, feather_schema
from cohortloom.sources.listing import SPLIT_BYTES, file_position, list_files

MAX_DISTINCT_SCHEMAS = 1000

_POSITION_FIELDS = [
    pa.field("_file", pa.string()),
    pa.field("_batch", pa.int64()),
    pa.field("_row", pa.int64()),
]

# Map Arrow types that Spark does not support to the closest type that can represent all their values.
_SPARK_TYPE_OVERRIDES = {
    pa.null(): pa.string(),
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
}


def read_feather(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    file_order: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the named columns from a Feather file or directory, widening types across files as needed.

    Each task decodes about ``split_bytes`` of one file, one record batch at a time, so neither the number nor
    the size of the files is limited by a single machine. Timestamps are truncated to microseconds.
    """
    files_df = list_files(spark, path).select(
        "path", ceil(col("length") / split_bytes).alias("shares")
    )
    schema_splits = _collect_distinct_schemas(files_df)
    if not schema_splits:
        raise SpecError(f"{path} holds no Feather files")
    file_schemas = [schema for schema, _ in schema_splits]
    num_tasks = sum(count for _, count in schema_splits)
    selected = (
        resolve_columns(file_schemas[0].names, names)
        if names
        else file_schemas[0].names
    )
    fields = [_common_field(name, file_schemas) for name in selected]
    schema = pa.schema(fields + _POSITION_FIELDS if file_order else fields)

    def read_splits(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (
            row for split_batch in split_batches for row in split_batch.to_pylist()
        ):
            for batch_index, batch in feather_batches(
                split["path"], selected, split["share"], split["shares"]
            ):
                arrays = [
                    batch[field.name].cast(
                        field.type, not pa.types.is_temporal(field.type)
                    )
                    for field in fields
                ]
                if file_order:
                    size = batch.num_rows
                    arrays += [
                        pa.repeat(split["path"], size),
                        pa.repeat(batch_index, size),
                        pa.array(np.arange(size)),
                    ]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    splits_df = files_df.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    df = splits_df.repartitionByRange(num_tasks, "path", "share").mapInArrow(
        read_splits, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )
    if not file_order:
        return df
    return df.select(
        *columns(selected),
        file_position(*columns(field.name for field in _POSITION_FIELDS)),
    )


def _collect_distinct_schemas(files_df: DataFrame) -> list[tuple[pa.Schema, int]]:
    """Return each distinct schema with its total split count, in file order. Footers are read on the executors."""

    def read_schemas(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in file_batches:
            schemas = (
                feather_schema(path).remove_metadata()
                for path in batch["path"].to_pylist()
            )
            yield batch.append_column(
                "layout",
                pa.array(
                    [schema.serialize().to_pybytes() for schema in schemas], "binary"
                ),
            )

    by_schema = files_df.mapInArrow(
        read_schemas, "path string, shares long, layout binary"
    ).groupBy("layout")
    rows = (
        by_schema.agg(F.sum("shares"), F.min("path").alias("first"))
        .orderBy("first")
        .take(MAX_DISTINCT_SCHEMAS + 1)
    )
    if len(rows) > MAX_DISTINCT_SCHEMAS:
        raise SpecError(
            f"The Feather files have over {MAX_DISTINCT_SCHEMAS} different schemas, and are hardly one table"
        )
    return [
        (pa.ipc.read_schema(pa.py_buffer(schema_bytes)), num_splits)
        for schema_bytes, num_splits, _ in rows
    ]


def _common_field(name: str, schemas: Sequence[pa.Schema]) -> pa.Field:
    """Unify a column's type across schemas, ignoring files where it is untyped because all its values are null."""
    types = {schema.field(name).type for schema in schemas if name in schema.names} - {
        pa.null()
    } or {pa.null()}
    try:
        candidate_schemas = [
            pa.schema([(name, _to_spark_compatible_type(data_type))])
            for data_type in types
        ]
        return pa.unify_schemas(candidate_schemas, promote_options="permissive").field(
            name
        )
    except pa.ArrowException:
        raise SpecError(
            f"The Feather files disagree on the type of {name}: {sorted(map(str, types))}"
        ) from None


def _to_spark_compatible_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(data_type):
        return _to_spark_compatible_type(data_type.value_type)
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us", "UTC" if data_type.tz else None)
    if pa.types.is_duration(data_type):
        return pa.duration("us")
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return pa.list_(_to_spark_compatible_type(data_type.value_type))
    if pa.types.is_struct(data_type):
        return pa.struct(
            [(field.name, _to_spark_compatible_type(field.type)) for field in data_type]
        )
    return _SPARK_TYPE_OVERRIDES.get(data_type, data_type)
