"""Data quality checks for validating a build, and approximate statistics for designing one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortloom.hospital.builds import load_cohort
from cohortloom.hospital.tables import (
    CONTACT,
    DRUG_CODE,
    FEATURE_SOURCES,
    KEY,
    LAB_CODE,
    LAB_VALUE,
    SYSTOLIC,
    load_bundled_spec,
    read_table,
    read_tables,
)
from cohortloom.operators import quality, sketches
from cohortloom.operators.cleaning import cast_to_text, drop_missing
from cohortloom.operators.joins import join_on_entity, union_tables
from cohortloom.operators.reductions import keep_first
from cohortloom.operators.statistics import profile
from cohortloom.presets import SMOKING_SCORES

CODE_COLUMNS = {
    "lab_results": LAB_CODE,
    "medications": DRUG_CODE,
    "observations": "item_code",
}
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
SUSPICIOUS_SHARE_THRESHOLD = 0.002


def repeated_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient keys in each source, which would cause join fan-out unless reduced first."""
    return union_tables(
        quality.find_duplicate_keys(df, KEY).select(lit(name).alias("source"), "*")
        for name, df in read_tables(spark, data_dir, FEATURE_SOURCES).items()
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact IDs linked to multiple patients, whose readings would be mismatched in a join on contact ID."""
    readings = read_tables(spark, data_dir, ["bmi_readings", "bp_readings"]).values()
    visits = drop_missing(
        union_tables(df.select(CONTACT, KEY) for df in readings)
    ).distinct()
    return quality.find_duplicate_keys(visits, CONTACT).withColumnRenamed(
        "n_rows", "n_patients"
    )


def crowded_lab_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients per lab test, and those with more values than a first/last aggregation retains."""
    return quality.audit_repeated_values(
        read_table(spark, data_dir, "lab_results"), KEY, LAB_CODE, LAB_VALUE
    )


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null-key, orphan and duplicate row counts and patient coverage for each source."""
    tables = read_tables(spark, data_dir, [*FEATURE_SOURCES, "observations"])
    report = quality.source_quality(tables, tables["patients"], KEY)
    return report.withColumnRenamed("entities_covered", "patients_covered")


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped sex values, smoking statuses and lab codes, which would silently become null."""
    tables = read_tables(
        spark, data_dir, ["patients", "smoking_records", "lab_results", "lab_codes"]
    )
    sex_mapping = load_bundled_spec("cardiovascular")["MergedTransforms"]["geslacht"][
        "kwargs"
    ]["map"]
    checks = [
        ("patients", "geslacht", sex_mapping),
        ("smoking_records", "ishuidigeroker", SMOKING_SCORES),
        ("lab_results", LAB_CODE, tables["lab_codes"]),
    ]
    unmapped = union_tables(
        quality.unmapped_values(tables[table], KEY, name, lookup).select(
            lit(name).alias("column_name"), "*"
        )
        for table, name, lookup in checks
    )
    return unmapped.withColumnRenamed("n_entities", "n_patients")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients included in the main feature table and those excluded for each reason."""
    tables = read_tables(spark, data_dir, ["patients", "bmi_readings", "bp_readings"])
    join_inputs = {"patients": tables["patients"].select(KEY)}
    exclusions = {}
    for kind, value_col in (("bmi", "bmi"), ("bp", SYSTOLIC)):
        first_readings = keep_first(
            tables[f"{kind}_readings"].select(KEY, CONTACT, value_col), KEY, CONTACT
        )
        join_inputs[kind] = first_readings.select(
            KEY, col(value_col).isNull().alias(f"{kind}_missing")
        )
        exclusions[f"no_{kind}_record"] = col(f"{kind}_missing").isNull()
        exclusions[f"first_{kind}_missing"] = col(f"{kind}_missing")
    return quality.attrition(join_on_entity(join_inputs, KEY), exclusions, "n_patients")


def feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the null count, range, mean and standard deviation of each feature in the main feature table."""
    features = load_cohort(spark, data_dir, output_dir).drop(KEY)
    return profile(features, features.columns)


def lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles for each lab test, to help choose plausible ranges."""
    return sketches.approx_quantiles(
        read_table(spark, data_dir, "lab_results"), LAB_CODE, LAB_VALUE, QUANTILES
    )


def coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union lab results, doses and observations into an event log of ``source``, patient, time and string ``code``."""
    return union_tables(
        cast_to_text(
            df.select(
                lit(name).alias("source"),
                KEY,
                "recorded_at",
                col(code_col).alias("code"),
            ),
            "code",
        )
        for (name, code_col), df in zip(
            CODE_COLUMNS.items(), read_tables(spark, data_dir, CODE_COLUMNS).values()
        )
    )


def code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each lab, drug and bedside code, to guide feature selection."""
    return sketches.approx_coverage(
        coded_events(spark, data_dir), ["source", "code"], KEY, "approx_patients"
    )


def heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter patient keys in the lab results, which are likely dummy or merged records."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "lab_results", KEY),
        KEY,
        SUSPICIOUS_SHARE_THRESHOLD,
        "approx_rows",
    )
