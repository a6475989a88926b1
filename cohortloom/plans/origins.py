"""Input origins for a job's sources: files, warehouses and caller-supplied DataFrames.

An origin reads the data and provides a signature for the checkpoint fingerprint. Only file origins support change
detection; checkpoints of other origins are reused only if the spec sets a ``version``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.names import columns, resolve_columns
from cohortloom.operators.cleaning import nans_to_nulls
from cohortloom.sources.files import read_files
from cohortloom.sources.listing import files_signature
from cohortloom.sources.warehouse import (
    CATALOG,
    Connection,
    check_request,
    read_warehouse,
)


def _select_subset(df: DataFrame, column_names: Sequence[str] | None) -> DataFrame:
    return (
        df.select(*columns(resolve_columns(df.columns, column_names)))
        if column_names
        else df
    )


@dataclass(frozen=True)
class FileOrigin:
    path: str
    file_format: str
    options: Mapping[str, Any] = field(default_factory=dict)
    file_order: bool = False

    shows_changes = True

    def read(
        self, spark: SparkSession, column_names: Sequence[str] | None
    ) -> DataFrame:
        return read_files(
            spark,
            self.path,
            column_names,
            file_format=self.file_format,
            file_order=self.file_order,
            **self.options,
        )

    def signature(self, spark: SparkSession) -> Any:
        return [self.file_format, self.options, files_signature(spark, self.path)]


@dataclass(frozen=True)
class WarehouseOrigin:
    connection: Connection | None = field(repr=False)
    query: str | None
    table: str | None

    shows_changes = False

    def __post_init__(self) -> None:
        check_request(self.connection, self.query, self.table)

    def read(
        self, spark: SparkSession, column_names: Sequence[str] | None
    ) -> DataFrame:
        return _select_subset(
            read_warehouse(spark, self.connection, query=self.query, table=self.table),
            column_names,
        )

    def signature(self, spark: SparkSession) -> Any:
        return [
            CATALOG if self.connection == CATALOG else self.connection["url"],
            self.query,
            self.table,
        ]


@dataclass(frozen=True, eq=False)
class FrameOrigin:
    """A batch or streaming DataFrame that the caller supplies."""

    rows: DataFrame

    shows_changes = False

    def read(
        self, spark: SparkSession, column_names: Sequence[str] | None
    ) -> DataFrame:
        return nans_to_nulls(_select_subset(self.rows, column_names))

    def signature(self, spark: SparkSession) -> Any:
        return self.rows.schema.simpleString()


Origin = FileOrigin | WarehouseOrigin | FrameOrigin
