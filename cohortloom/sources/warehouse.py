"""Read warehouse tables and SQL query results through the Spark catalog or JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import SpecError
from cohortloom.operators.cleaning import nans_to_nulls
from cohortloom.runtime import materialize

log = logging.getLogger(__name__)

CATALOG = "catalog"
DEFAULT_PARTITIONS = 4

Connection = str | Mapping[str, Any]


class ExtractResult(NamedTuple):
    table: DataFrame
    rows: int


def check_request(
    connection: Connection | None, query: str | None, table: str | None
) -> None:
    """Validate that a warehouse read specifies a connection and a query or table."""
    if connection != CATALOG and not (
        isinstance(connection, Mapping) and connection.get("url")
    ):
        raise SpecError(
            f"The warehouse needs a connection: {CATALOG!r}, or JDBC options with a url"
        )
    if not query and not table:
        raise SpecError("A warehouse source needs a query or a table")


def jdbc_options(
    connection: Mapping[str, Any], query: str | None, table: str | None
) -> dict[str, Any]:
    """Build JDBC reader options. A query is wrapped as a subquery, which Spark requires for partitioned reads."""
    relation = f"({query.strip().rstrip(';')}) fetched" if query else table
    return {
        "fetchsize": 10_000,
        "preferTimestampNTZ": True,
        **connection,
        "dbtable": relation,
    }


def read_warehouse(
    spark: SparkSession,
    connection: Connection | None,
    *,
    query: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read the result of ``query`` if given, otherwise all rows of ``table``, converting NaN to null.

    ``connection`` is ``"catalog"`` or Spark's JDBC options. For a large JDBC source, set ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` to avoid reading it in a single task.
    """
    check_request(connection, query, table)
    if connection == CATALOG:
        return nans_to_nulls(spark.sql(query) if query else spark.table(table))
    return nans_to_nulls(
        spark.read.format("jdbc")
        .options(**jdbc_options(connection, query, table))
        .load()
    )


def extract(spark: SparkSession, config: Mapping[str, Any] | None) -> ExtractResult:
    """Extract the configured ``query`` or ``table`` over its ``connection`` into ``npartitions`` partitions.

    The result is materialized eagerly and only once, so query errors are raised here, and the row count matches
    the returned data even if the warehouse is updated concurrently.
    """
    if not config:
        raise SpecError("The warehouse configuration is missing")
    source_df = read_warehouse(
        spark,
        config.get("connection"),
        query=config.get("query"),
        table=config.get("table"),
    )
    extracted_df = materialize(source_df, "extract")
    row_count = extracted_df.count()
    log.info("Fetched %d rows from the warehouse", row_count)
    return ExtractResult(
        extracted_df.repartition(config.get("npartitions", DEFAULT_PARTITIONS)),
        row_count,
    )
