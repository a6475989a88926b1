"""Ingest raw CSV deliveries into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortloom.filesystem import join, literal
from cohortloom.hospital.tables import DIAGNOSIS, KEY, LAB_CODE, LAB_VALUE
from cohortloom.operators.joins import union_tables
from cohortloom.runtime import run_in_parallel, read_with_schema, create_scratch_folder
from cohortloom.sources.files import read_files
from cohortloom.sources.parquet import write_parquet

# Table name -> (column identifying the diagnosis or lab test, DDL schema of the non-string columns).
DELIVERIES = {
    "diagnoses": (DIAGNOSIS, "recorded_at timestamp_ntz"),
    "lab_results": (LAB_CODE, f"recorded_at timestamp_ntz, {LAB_VALUE} double"),
}


def land_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Write the folders ``diagnoses.csv`` and ``lab_results.csv`` as Parquet tables, and list what has landed.

    Line endings may be mixed, blank lines are skipped and short rows are padded with nulls. A row with too many cells,
    a value of the wrong type or a byte that ``encoding`` lacks fails the job, so nothing is lost or altered unnoticed.
    """
    folder = output_dir or create_scratch_folder(spark, "landed")

    def ingest(table: str) -> DataFrame:
        entry_col, schema = DELIVERIES[table]
        raw_df = read_files(
            spark,
            literal(join(data_dir, f"{table}.csv")),
            schema=schema,
            encoding=encoding,
        )
        ingested_df = read_with_schema(
            spark,
            raw_df.schema,
            write_parquet(raw_df, join(folder, f"{table}.parquet")),
        )
        return ingested_df.withColumn("source", lit(table)).withColumnRenamed(
            entry_col, "entry"
        )

    return union_tables(run_in_parallel(spark, ingest, DELIVERIES)).select(
        "source", KEY, "recorded_at", LAB_VALUE, "entry"
    )
