"""Readers and bundled specs for the hospital exports, one Parquet table each. Most column names are Dutch."""

from __future__ import annotations

import json
from collections.abc import Iterable
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.filesystem import join
from cohortloom.functions.dates import timestamp_ntz_literal
from cohortloom.operators.pivot import filter_codes
from cohortloom.runtime import run_in_parallel
from cohortloom.sources.files import read_files
from cohortloom.streaming.feeds import read_feed

KEY = "pseudo_id"
CONTACT = "patientcontactid"
SYSTOLIC = "systolischebloeddrukwaarde"
DIASTOLIC = "diastolischebloeddrukwaarde"
DIAGNOSIS = "diagnoseomschrijving"
DRUG_CODE = "atcklassecode"
LAB_CODE = "bepalingcode"
LAB_VALUE = "uitslagnumeriek"

# Lab test codes and their output column names.
CREATININE = "RKRE;BL"
LAB_PANEL = {
    CREATININE: "creatinine",
    "XGLU;BL": "glucose",
    "XKAL;BL": "potassium",
    "XOUD;BL": "retired_test",
}

_TIMESTAMP_COLUMNS_DDL = "recorded_at timestamp_ntz, loaded_at timestamp_ntz"

# Schemas for streaming reads of the record tables that the feature table is built from.
STREAM_SCHEMAS = {
    "admissions": f"{KEY} string, opnamedatum string, ontslagdatum string, specialisme string, loaded_at timestamp_ntz",
    "smoking_records": f"{KEY} string, ishuidigeroker string, {_TIMESTAMP_COLUMNS_DDL}",
    "bmi_readings": f"{KEY} string, {CONTACT} bigint, bmi double, {_TIMESTAMP_COLUMNS_DDL}",
    "bp_readings": f"{KEY} string, {CONTACT} bigint, {SYSTOLIC} double, {DIASTOLIC} double, {_TIMESTAMP_COLUMNS_DDL}",
    "diagnoses": f"{KEY} string, {DIAGNOSIS} string, {_TIMESTAMP_COLUMNS_DDL}",
    "medications": f"{KEY} string, {DRUG_CODE} string, toedieningsroute string, {_TIMESTAMP_COLUMNS_DDL}",
    "lab_results": f"{KEY} string, {LAB_CODE} string, {LAB_VALUE} double, result_id bigint, {_TIMESTAMP_COLUMNS_DDL}",
}
RECORD_TABLES = tuple(STREAM_SCHEMAS)
FEATURE_SOURCES = ("patients", *RECORD_TABLES)


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of an exported table (all by default), converting NaN to null."""
    return read_files(spark, join(data_dir, f"{table}.parquet"), columns)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    return dict(
        run_in_parallel(
            spark, lambda table: (table, read_table(spark, data_dir, table)), tables
        )
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table as a stream of its existing and newly arriving files."""
    return read_feed(spark, join(data_dir, f"{table}.parquet"), STREAM_SCHEMAS[table])


def register_tables(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Register each exported table as a temporary view with the same name."""
    for table in tables:
        spark.read.parquet(join(data_dir, f"{table}.parquet")).createOrReplaceTempView(
            table
        )


def read_creatinine_results(
    spark: SparkSession, data_dir: str, name: str = "creatinine"
) -> DataFrame:
    """Read the creatinine lab results, renaming the value column to ``name``."""
    results = filter_codes(
        read_table(spark, data_dir, "lab_results"), LAB_CODE, [CREATININE]
    )
    return results.withColumnRenamed(LAB_VALUE, name)


def filter_loaded_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Return the records loaded before ``cutoff``. Records with a null ``loaded_at`` are always included."""
    return df.filter(
        col("loaded_at").isNull() | (col("loaded_at") < timestamp_ntz_literal(cutoff))
    )


def filter_loaded_since(df: DataFrame, cutoff: str) -> DataFrame:
    return df.filter(col("loaded_at") >= timestamp_ntz_literal(cutoff))


def load_bundled_spec(name: str, **overrides: Any) -> dict[str, Any]:
    """Load a JSON spec from the ``specs`` directory and apply ``overrides`` to its top-level keys."""
    text = (
        resources.files(__package__)
        .joinpath("specs", f"{name}.json")
        .read_text("utf-8")
    )
    return {**json.loads(text), **overrides}
