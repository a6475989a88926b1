"""Longitudinal patient features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortloom.functions.flags import as_flag, contains_term, first_matching_label
from cohortloom.hospital.tables import (
    DIAGNOSIS,
    DRUG_CODE,
    KEY,
    LAB_CODE,
    LAB_VALUE,
    SYSTOLIC,
    read_creatinine_results,
    read_table,
    read_tables,
)
from cohortloom.operators import timeline
from cohortloom.operators.cleaning import drop_missing, fill_missing, parse_dates
from cohortloom.operators.pivot import filter_codes
from cohortloom.presets import ACE_INHIBITORS, DRUG_CLASSES

RECORDED_AT = "recorded_at"
MAX_MEDICATION_GAP = timedelta(days=30)

# Plausible creatinine range and KDIGO criteria for acute kidney injury. Concentrations are in micromoles per litre.
PLAUSIBLE_CREATININE_RANGE = (10, 2000)
CREATININE_RISE_THRESHOLD_48H = 26.5
CREATININE_RATIO_THRESHOLD_7D = 1.5


def features_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features per admission: latest BMI, blood pressure and creatinine, and diabetes history.

    Unlike the main feature table, which uses each patient's full history, this uses an as-of join to avoid leakage.
    """
    tables = read_tables(
        spark, data_dir, ["admissions", "bmi_readings", "bp_readings", "diagnoses"]
    )
    admissions = parse_dates(tables["admissions"], "opnamedatum").withColumnRenamed(
        "opnamedatum", RECORDED_AT
    )
    diagnoses = tables["diagnoses"].withColumn(
        "diabetes", contains_term(col(DIAGNOSIS), "diabetes")
    )
    features = {
        "bmi": tables["bmi_readings"],
        SYSTOLIC: tables["bp_readings"],
        "creatinine": read_creatinine_results(spark, data_dir),
        "diabetes": diagnoses.filter("diabetes = 1"),
    }
    joined = timeline.as_of_join(
        admissions, features, KEY, RECORDED_AT
    ).withColumnRenamed(RECORDED_AT, "opnamedatum")
    return fill_missing(joined, {"diabetes": 0})


def kidney_injury_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each plausible creatinine result for acute kidney injury against the 48-hour and 7-day rolling minimums.

    ``injury`` is null if the patient has no baseline result in the preceding 7 days.
    """
    value = col("creatinine")
    plausible = read_creatinine_results(spark, data_dir).filter(
        value.between(*PLAUSIBLE_CREATININE_RANGE)
    )
    results = drop_missing(
        plausible.select("result_id", KEY, RECORDED_AT, "creatinine")
    ).distinct()
    for name, lookback in {
        "low_48h": timedelta(hours=48),
        "low_7d": timedelta(days=7),
    }.items():
        results = timeline.trailing_minimum(
            results, KEY, at=RECORDED_AT, value="creatinine", span=lookback, name=name
        )
    meets_kdigo = (value >= col("low_48h") + CREATININE_RISE_THRESHOLD_48H) | (
        value >= CREATININE_RATIO_THRESHOLD_7D * col("low_7d")
    )
    return results.withColumn(
        "injury", when(col("low_7d").isNotNull(), as_flag(meets_kdigo))
    )


def lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest result per patient and lab test, with the change and elapsed time."""
    results = read_table(spark, data_dir, "lab_results")
    return timeline.first_last_change(
        results, [KEY, LAB_CODE], at=RECORDED_AT, value=LAB_VALUE, sequence="result_id"
    )


def patient_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean BMI, systolic pressure and creatinine per patient and calendar year with any such measurement."""
    features = {
        "mean_bmi": read_table(spark, data_dir, "bmi_readings").withColumnRenamed(
            "bmi", "mean_bmi"
        ),
        "mean_systolic": read_table(spark, data_dir, "bp_readings").withColumnRenamed(
            SYSTOLIC, "mean_systolic"
        ),
        "mean_creatinine": read_creatinine_results(spark, data_dir, "mean_creatinine"),
    }
    return timeline.yearly_means(features, KEY, RECORDED_AT)


def creatinine_around_ace_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatinine just before and after each patient's first ACE inhibitor dose, which can raise creatinine."""
    doses = drop_missing(
        filter_codes(
            read_table(spark, data_dir, "medications"), DRUG_CODE, ACE_INHIBITORS
        ),
        [KEY, RECORDED_AT],
    )
    first_doses = doses.groupBy(KEY).agg(F.min(RECORDED_AT).alias("started_at"))
    results = read_creatinine_results(spark, data_dir)
    return timeline.add_pre_post_values(
        first_doses,
        results,
        KEY,
        event_at="started_at",
        at=RECORDED_AT,
        value="creatinine",
        sequence="result_id",
    )


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's ACE inhibitor and beta blocker doses into episodes per class, split at gaps over 30 days."""
    drug_class = first_matching_label(
        {name: col(DRUG_CODE).isin(*codes) for name, codes in DRUG_CLASSES.items()}
    )
    drug_codes = [code for codes in DRUG_CLASSES.values() for code in codes]
    doses = filter_codes(
        read_table(spark, data_dir, "medications"), DRUG_CODE, drug_codes
    )
    classified_doses = doses.withColumn("drug_class", drug_class)
    return timeline.build_episodes(
        classified_doses,
        [KEY, "drug_class"],
        RECORDED_AT,
        MAX_MEDICATION_GAP,
        count="n_doses",
    )
