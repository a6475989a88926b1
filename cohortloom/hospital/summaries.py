"""Per-patient aggregations of individual source tables: first records, flags and pivots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from cohortloom import presets
from cohortloom.filesystem import join
from cohortloom.hospital.tables import (
    CONTACT,
    CREATININE,
    DIAGNOSIS,
    DIASTOLIC,
    DRUG_CODE,
    KEY,
    LAB_CODE,
    LAB_PANEL,
    LAB_VALUE,
    SYSTOLIC,
    load_bundled_spec,
    read_table,
    read_tables,
)
from cohortloom.operators import reductions
from cohortloom.operators.joins import coalesce_tables, fan_out, flag_above_limit
from cohortloom.operators.pivot import (
    matrix_columns,
    pivot,
    pivot_matrix,
    unpivot_matrix,
)
from cohortloom.plans.job import FeatureJob
from cohortloom.runtime import read_with_schema, create_scratch_folder
from cohortloom.sources.parquet import write_parquet

# Flag columns and their Dutch search terms: diabetes, hypertension, heart failure, COPD, renal failure and stroke.
CONDITIONS = {
    "diabetes": "diabetes",
    "hypertensie": "hypertensie",
    "hartfalen": "hartfalen",
    "copd": "COPD",
    "nierinsufficientie": "nierinsufficiëntie",
    "cva": "c.v.a.",
}

# The item code of creatinine measured at the bedside.
CREATININE_ITEM = 201


def first_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's blood pressure row with the lowest contact id, including any missing values."""
    return reductions.keep_first(
        read_table(spark, data_dir, "bp_readings"), KEY, CONTACT
    )


def first_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest admission and its ward. The date is null if none can be parsed."""
    admissions = read_table(
        spark, data_dir, "admissions", KEY, "opnamedatum", "specialisme"
    )
    return reductions.keep_earliest(admissions, KEY, "opnamedatum")


def smoking_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag smoking per patient: 1 if any answer is yes, 0 for other recognised answers, null if none is recognised."""
    answers = read_table(spark, data_dir, "smoking_records")
    return reductions.flag_mapped_max(
        answers, KEY, "ishuidigeroker", presets.SMOKING_SCORES, presets.MISSING_LABEL
    )


def condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag six conditions per patient by keyword matching on diagnosis text. Negation is not handled."""
    return reductions.flag_keywords(
        read_table(spark, data_dir, "diagnoses"), KEY, DIAGNOSIS, CONDITIONS
    )


def medication_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ACE inhibitor and beta blocker use for each patient with at least one medication record."""
    return reductions.flag_codes(
        read_table(spark, data_dir, "medications"), KEY, DRUG_CODE, presets.DRUG_CLASSES
    )


def first_known_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first non-null systolic and diastolic pressure, possibly from different readings."""

    def build_reduction(
        df: DataFrame, value_col: str, out_col: str
    ) -> reductions.Reduction:
        return reductions.Reduction.of(
            df, KEY, reductions.first_non_null(out_col, col(value_col), col(CONTACT))
        )

    source_cols = {"first_systolic": SYSTOLIC, "first_diastolic": DIASTOLIC}
    branches = {
        name: partial(build_reduction, value_col=column, out_col=name)
        for name, column in source_cols.items()
    }
    readings = read_table(spark, data_dir, "bp_readings").filter(
        coalesce(SYSTOLIC, DIASTOLIC).isNotNull()
    )
    return fan_out(readings, KEY, branches)


def creatinine_from_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest lab creatinine, falling back to the latest bedside value, with its ``source``."""
    patients, results, readings = read_tables(
        spark, data_dir, ["patients", "lab_results", "observations"]
    ).values()
    lab = pivot(
        results,
        KEY,
        LAB_CODE,
        LAB_VALUE,
        {CREATININE: "creatinine"},
        sequence="result_id",
    )
    bedside = pivot(
        readings,
        KEY,
        "item_code",
        "reading",
        {CREATININE_ITEM: "creatinine"},
        sequence="observation_id",
    )
    return coalesce_tables(
        patients.select(KEY),
        {"lab": lab, "bedside": bedside},
        KEY,
        "creatinine",
        origin="source",
    )


def high_result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether any result exceeded the normal range, per patient and test in ``lab_codes``."""
    results, codes = (
        read_table(spark, data_dir, table) for table in ("lab_results", "lab_codes")
    )
    return flag_above_limit(
        results,
        codes,
        KEY,
        code=LAB_CODE,
        value=LAB_VALUE,
        limit="normal_high",
        name="ever_high",
    )


def first_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first finite reading per patient and bedside item, since devices can emit NaN and infinity."""
    readings = read_table(spark, data_dir, "observations")
    return reductions.first_finite(
        readings, [KEY, "item_code"], "reading", "observation_id"
    )


def lab_panel(results: DataFrame, agg: str) -> DataFrame:
    """Pivot batch or streaming lab results to one column per test in ``LAB_PANEL``."""
    return pivot(
        results, KEY, LAB_CODE, LAB_VALUE, LAB_PANEL, agg=agg, sequence="result_id"
    )


def baseline_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first value per panel test."""
    return lab_panel(read_table(spark, data_dir, "lab_results"), "first")


def latest_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest value per panel test."""
    return lab_panel(read_table(spark, data_dir, "lab_results"), "last")


def lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's values per panel test, as a measure of monitoring intensity."""
    return lab_panel(read_table(spark, data_dir, "lab_results"), "count")


def lab_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's mean and sum of creatinine and glucose, as configured in the spec."""
    return FeatureJob(
        spark, load_bundled_spec("lab_totals", absolute_path=data_dir)
    ).table()


def bedside_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest bedside measurements. The spec lists the integer item codes as strings."""
    return FeatureJob(
        spark, load_bundled_spec("bedside_vitals", absolute_path=data_dir)
    ).table()


def latest_labs_from_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """As :func:`latest_labs`, for the CSV files in ``lab_results.csv``, where the last line of the last file wins."""
    return FeatureJob(
        spark, load_bundled_spec("lab_exports", absolute_path=export_dir)
    ).table()


def lab_matrix(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a matrix of latest values per patient and test in ``lab_codes``; return its non-null cells unpivoted."""
    results, codes = (
        read_table(spark, data_dir, table) for table in ("lab_results", "lab_codes")
    )
    aliases = matrix_columns(codes, LAB_CODE, "test_name", reserved=[KEY])
    matrix = pivot_matrix(
        results, KEY, LAB_CODE, LAB_VALUE, aliases, sequence="result_id"
    )
    output_path = write_parquet(
        matrix,
        path or join(create_scratch_folder(spark, "matrix"), "lab_matrix.parquet"),
    )
    return unpivot_matrix(
        read_with_schema(spark, matrix.schema, output_path),
        KEY,
        LAB_CODE,
        "value",
        aliases,
    )
