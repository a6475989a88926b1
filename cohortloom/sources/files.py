"""Common entry point for reading all supported file formats."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import SpecError
from cohortloom.operators.cleaning import nans_to_nulls
from cohortloom.sources.csv_files import read_csv
from cohortloom.sources.feather import read_feather
from cohortloom.sources.parquet import read_parquet

READERS = {"csv": read_csv, "feather": read_feather, "parquet": read_parquet}
SUFFIXES = {
    ".csv": "csv",
    ".csv.gz": "csv",
    ".feather": "feather",
    ".parquet": "parquet",
}


def split_suffix(path: str) -> tuple[str, str | None]:
    """Return the path without its format suffix, and the file format (``None`` if the suffix is not recognized)."""
    path = path.rstrip("/")
    for suffix, file_format in SUFFIXES.items():
        if path.lower().endswith(suffix):
            return path[: -len(suffix)], file_format
    return path, None


def read_files(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    *,
    file_format: str | None = None,
    file_order: bool = False,
    **options: Any,
) -> DataFrame:
    """Read the named columns (all by default) from a file, directory or glob, converting NaN to null.

    The format is inferred from the suffix unless ``file_format`` is set. ``options`` are passed to its reader.
    ``file_order`` adds the ``FILE_ORDER`` column, for data that can only be ordered by position in the source files.
    """
    file_format = file_format or split_suffix(path)[1]
    if file_format not in READERS:
        raise SpecError(
            f"Cannot tell how to read {path}; the formats are {sorted(READERS)}"
        )
    return nans_to_nulls(
        READERS[file_format](spark, path, names, file_order=file_order, **options)
    )
