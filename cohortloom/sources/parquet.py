"""Read and write Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from cohortloom.errors import SpecError
from cohortloom.filesystem import HadoopPath
from cohortloom.functions.dates import from_epoch_micros
from cohortloom.functions.names import column, quote_identifier, resolve_columns
from cohortloom.runtime import NANOS_AS_LONG_CONF
from cohortloom.sources.arrow_files import open_file
from cohortloom.sources.listing import file_position

REPLACED_FOLDER = "_replaced"


def read_parquet(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    file_order: bool = False,
) -> DataFrame:
    """Read the named columns from a Parquet file or directory."""
    df = spark.read.parquet(path)
    timestamp_cols = _nanosecond_timestamps(df)
    selected = resolve_columns(df.columns, names) if names else df.columns
    projection = [
        timestamp_cols[name].alias(name) if name in timestamp_cols else column(name)
        for name in selected
    ]
    if file_order:
        projection.append(
            file_position(
                col("_metadata.file_path"), lit(0), col("_metadata.row_index")
            )
        )
    return df.select(*projection)


def _nanosecond_timestamps(df: DataFrame) -> dict[str, Column]:
    """Return timestamp conversion expressions for the columns that Spark read as epoch nanoseconds."""
    nanos_as_long = df.sparkSession.conf.get(NANOS_AS_LONG_CONF).lower() == "true"
    if not nanos_as_long or all(data_type != "bigint" for _, data_type in df.dtypes):
        return {}
    with open_file(unquote(df.inputFiles()[0])) as file:
        file_schema = pq.read_schema(file)
    timestamp_cols = {}
    for field in file_schema:
        if pa.types.is_timestamp(field.type) and (field.name, "bigint") in df.dtypes:
            micros = expr(f"{quote_identifier(field.name)} div 1000")
            timestamp_cols[field.name] = (
                timestamp_micros(micros) if field.type.tz else from_epoch_micros(micros)
            )
    return timestamp_cols


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partitions: int | None = None,
    compression: str = "snappy",
) -> str:
    """Write ``df`` as a Parquet table at ``path``, in ``partitions`` files if given, and return the path.

    An existing table stays readable until the new one is fully written, and is then moved to the sibling
    ``_replaced`` directory. A failed run therefore loses no output, and a bad run can be rolled back.
    """
    if partitions is not None:
        df = df.repartition(partitions)
    writer = df.write.option("compression", compression)
    target = HadoopPath(df.sparkSession, path)
    if not target.exists():
        writer.parquet(path)
        return path
    if not _is_table(target):
        raise SpecError(
            f"{path} holds something other than a Parquet table and will not be replaced"
        )
    attempt_id = f"{target.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = target.parent / f"_draft-{attempt_id}"
    writer.parquet(str(staging_dir))
    target.move_to(target.parent / REPLACED_FOLDER / attempt_id)
    staging_dir.move_to(target)
    return path


def _is_table(location: HadoopPath) -> bool:
    if location.is_file():
        return location.name.endswith(".parquet")
    return location.count("[^_.]*") == location.count("part[-.]*")
