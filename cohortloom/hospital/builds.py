"""Feature tables built from the bundled specs.

Jobs that write output take an ``output_dir``, which defaults to a session-scoped scratch folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.dates import timestamp_ntz_literal
from cohortloom.hospital.tables import (
    FEATURE_SOURCES,
    RECORD_TABLES,
    load_bundled_spec,
    filter_loaded_since,
    read_tables,
    register_tables,
)
from cohortloom.plans import changes
from cohortloom.plans.incremental import merge_new_rows
from cohortloom.plans.job import FeatureJob, build_feature_table
from cohortloom.runtime import create_scratch_folder
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.warehouse import CATALOG, extract, read_warehouse

CARDIOVASCULAR_DOSES = """
    SELECT m.pseudo_id, m.atcklassecode, m.recorded_at, p.geboortejaar, p.geslacht
    FROM medications m JOIN patients p ON m.pseudo_id = p.pseudo_id
    WHERE m.atcklassecode LIKE 'C%'
"""


def run_spec(
    spark: SparkSession, spec: Mapping[str, Any], output_dir: str | None = None
) -> DataFrame:
    """Run a spec, write its checkpoints and output to ``output_dir``, and read the output table back."""
    folder = output_dir or create_scratch_folder(spark, spec["name"])
    return spark.read.parquet(
        build_feature_table(spark, {**spec, "preprocessing": folder})
    )


def with_cardiovascular_features(sources: Mapping[str, Any]) -> dict[str, Any]:
    """Add the cardiovascular feature definitions to a spec that only defines the eight sources."""
    spec = load_bundled_spec("cardiovascular")
    sections = ("dates", "PreTransforms", "MergedTransforms", "final_cols")
    return {**sources, **{section: spec[section] for section in sections}}


def cardiovascular_job(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame] | None = None
) -> FeatureJob:
    """Create the job for :func:`cardiovascular_table`, with ``tables`` overriding the corresponding exports."""
    return FeatureJob(
        spark,
        load_bundled_spec("cardiovascular", absolute_path=data_dir),
        tables=tables,
    )


def load_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`cardiovascular_table` with ``extra`` columns for downstream analysis, without writing it.

    If ``output_dir`` points to an existing build, its checkpoints are reused and unchanged exports are not reread.
    """
    spec = load_bundled_spec(
        "cardiovascular", absolute_path=data_dir, preprocessing=output_dir
    )
    job = FeatureJob(spark, {**spec, "final_cols": [*spec["final_cols"], *extra]})
    return job.table_from_checkpoints() if output_dir else job.table()


def cardiovascular_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main feature table: one row per patient with a non-null first BMI and first blood pressure.

    Features are sex, age at first admission, seconds from first admission to death, first BMI and blood pressure,
    flags for any history of smoking, diabetes, ACE inhibitor use and beta blocker use, and the last creatinine.
    """
    return run_spec(
        spark, load_bundled_spec("cardiovascular", absolute_path=data_dir), output_dir
    )


def cardiovascular_table_from_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main feature table from catalog tables and a SQL query instead of files."""
    register_tables(spark, data_dir, FEATURE_SOURCES)
    return run_spec(
        spark,
        with_cardiovascular_features(load_bundled_spec("warehouse_sources")),
        output_dir,
    )


def merged_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join all patients to the reduced sources, for inspection before feature derivation and filtering."""
    return run_spec(
        spark, load_bundled_spec("merged_sources", absolute_path=data_dir), output_dir
    )


def renal_study_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the renal study feature table, whose cohort is defined by the pivoted lab results."""
    return run_spec(
        spark, load_bundled_spec("renal_study", absolute_path=data_dir), output_dir
    )


def admission_level_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature table with one row per admission, plus one for each patient with no admissions."""
    return run_spec(
        spark, load_bundled_spec("admission_level", absolute_path=data_dir), output_dir
    )


def add_bedside_features(
    spark: SparkSession,
    data_dir: str,
    base_table: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add heart rate and weight to a copy of a stored main feature table, without rereading its sources."""
    spec = load_bundled_spec(
        "bedside_extension",
        absolute_path=data_dir,
        tabular=base_table,
        npartitions=partitions,
    )
    return run_spec(spark, spec, output_dir)


def merge_loads(
    spark: SparkSession, data_dir: str, table: KeyedTable, since: str
) -> DataFrame:
    """Incrementally update a stored main feature table with the records loaded at or after ``since``."""
    tables = read_tables(spark, data_dir, RECORD_TABLES)
    new_rows = {name: filter_loaded_since(df, since) for name, df in tables.items()}
    merge_new_rows(cardiovascular_job(spark, data_dir, tables=tables), table, new_rows)
    return table.read()


def changes_since(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Return the patients inserted, updated or deleted in the main feature table by loads at or after ``cutoff``."""
    return changes.changes_since(
        cardiovascular_job(spark, data_dir),
        RECORD_TABLES,
        "loaded_at",
        timestamp_ntz_literal(cutoff),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns after each stage of the first-BMI job, to show where rows are dropped."""
    return FeatureJob(
        spark, load_bundled_spec("first_bmi", absolute_path=data_dir)
    ).stage_counts()


def fetched_admissions(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Read the full admissions table from the warehouse by name.

    The read is lazy to allow predicate pushdown and column pruning. It is repartitioned if ``partitions`` is set.
    """
    register_tables(spark, data_dir, ["admissions"])
    admissions = read_warehouse(spark, CATALOG, table="admissions")
    return admissions.repartition(partitions) if partitions else admissions


def cardiovascular_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cardiovascular drug doses from the warehouse, with each patient's birth year and sex."""
    register_tables(spark, data_dir, ["medications", "patients"])
    return extract(
        spark,
        {"connection": CATALOG, "table": "patients", "query": CARDIOVASCULAR_DOSES},
    ).table
