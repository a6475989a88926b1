"""Row-level cleaning and transformations for hospital records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.filesystem import join
from cohortloom.functions.dates import ISO_FORMATS
from cohortloom.functions.flags import contains_term, in_codes
from cohortloom.hospital.tables import (
    CONTACT,
    DIAGNOSIS,
    DIASTOLIC,
    DRUG_CODE,
    KEY,
    LAB_CODE,
    LAB_PANEL,
    LAB_VALUE,
    SYSTOLIC,
    read_table,
)
from cohortloom.operators import cleaning
from cohortloom.operators.joins import join_natural, look_up
from cohortloom.operators.ordering import number_rows, preview
from cohortloom.operators.pivot import filter_codes
from cohortloom.plans.transforms import apply_transforms
from cohortloom.presets import DRUG_CLASSES, MISSING_LABEL
from cohortloom.runtime import read_with_schema, create_scratch_folder
from cohortloom.sources.parquet import write_parquet

ENGLISH_NAMES = {
    "geboortejaar": "birth_year",
    "geboortemaand": "birth_month",
    "geslacht": "sex",
    "overlijdensdatum": "date_of_death",
}

PRESSURE_STEPS = {
    "pulse_pressure": {"func": "diff", "kwargs": {"start": DIASTOLIC, "end": SYSTOLIC}},
    "mean_pressure": {
        "func": "mean_arterial",
        "kwargs": {"diastolic": DIASTOLIC, "pulse": "pulse_pressure"},
    },
    "complete": {"func": "dropna", "kwargs": {"subset": ["mean_pressure"]}},
}


def patients_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients table with English column names for external consumers."""
    return cleaning.rename_columns(
        read_table(spark, data_dir, "patients"), ENGLISH_NAMES
    )


def panel_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results used by the panel pivots. The code filter is pushed down to the file scan."""
    results = read_table(
        spark, data_dir, "lab_results", KEY, LAB_CODE, LAB_VALUE, "result_id"
    )
    return filter_codes(results, LAB_CODE, LAB_PANEL)


def flagged_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a diabetes flag to each diagnosis so the patient-level flag can be traced to its source rows."""
    diagnoses = read_table(spark, data_dir, "diagnoses", KEY, DIAGNOSIS, "recorded_at")
    return diagnoses.withColumn("diabetes", contains_term(col(DIAGNOSIS), "diabetes"))


def flagged_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ACE inhibitor and beta blocker flags to each dose so the patient-level flags can be traced."""
    doses = read_table(spark, data_dir, "medications", KEY, DRUG_CODE, "recorded_at")
    return doses.withColumns(
        {name: in_codes(col(DRUG_CODE), codes) for name, codes in DRUG_CLASSES.items()}
    )


def admission_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each admission's raw date string, timestamp and parse status (``parsed``, ``missing`` or ``bad``).

    Parsing is more lenient than in the feature table: it also accepts day-first dates and surrounding spaces.
    """
    raw_df = read_table(spark, data_dir, "admissions").select(
        KEY, col("opnamedatum").alias("raw"), "opnamedatum"
    )
    formats = [*ISO_FORMATS, "dd-MM-yyyy"]
    return cleaning.parse_dates(
        raw_df, "opnamedatum", formats, trim=True, strict=strict, status="status"
    )


def lengths_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each admission's signed length of stay, in seconds and in calendar year boundaries crossed."""
    stays = read_table(
        spark, data_dir, "admissions", KEY, "opnamedatum", "ontslagdatum"
    )
    for date_col in ("opnamedatum", "ontslagdatum"):
        stays = cleaning.parse_dates(stays, date_col)
    for unit in ("second", "year"):
        stays = cleaning.add_difference(
            stays, f"stay_{unit}s", start="opnamedatum", end="ontslagdatum", level=unit
        )
    return stays


def labelled_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doses with ``NA`` sentinel values and null drug codes replaced by ``missing``."""
    doses = read_table(
        spark,
        data_dir,
        "medications",
        KEY,
        DRUG_CODE,
        "toedieningsroute",
        "recorded_at",
    )
    labelled_df = cleaning.replace_sentinel(
        doses, "NA", MISSING_LABEL, [DRUG_CODE, "toedieningsroute"]
    )
    return cleaning.fill_missing(labelled_df, {DRUG_CODE: MISSING_LABEL})


def complete_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blood pressure readings with no missing values."""
    return cleaning.drop_missing(read_table(spark, data_dir, "bp_readings"))


def filled_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient demographics, filling null birth months with mid-year and null sex with ``missing``."""
    patients = read_table(
        spark, data_dir, "patients", KEY, "geboortejaar", "geboortemaand", "geslacht"
    )
    return cleaning.fill_missing(
        patients, {"geboortemaand": 6.5, "geslacht": MISSING_LABEL}
    )


def named_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each lab result's code with its test name, or null if the code is not in the lookup table."""
    results = read_table(
        spark, data_dir, "lab_results", "result_id", KEY, LAB_CODE, LAB_VALUE
    )
    lab_codes = read_table(spark, data_dir, "lab_codes")
    return look_up(results, lab_codes, LAB_CODE, "test_name").select(
        "result_id", KEY, "test_name", LAB_VALUE
    )


def mean_arterial_pressure(
    df: DataFrame, *, out_col: str, diastolic: str, pulse: str
) -> DataFrame:
    """Add mean arterial pressure (diastolic plus a third of pulse pressure). Used as a custom transform."""
    return df.withColumn(out_col, col(diastolic) + col(pulse) / 3)


def derived_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive pulse and mean pressure using built-in and custom transforms, dropping rows where either is missing."""
    readings = read_table(spark, data_dir, "bp_readings")
    derived_df = apply_transforms(
        readings, PRESSURE_STEPS, custom={"mean_arterial": mean_arterial_pressure}
    )
    return derived_df.select(KEY, CONTACT, "pulse_pressure", "mean_pressure")


def readings_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join BMI readings to systolic pressures on contact id. The patient id is not part of the join key."""
    bmi = read_table(spark, data_dir, "bmi_readings", KEY, CONTACT, "bmi")
    return join_natural(
        bmi, read_table(spark, data_dir, "bp_readings", KEY, CONTACT, SYSTOLIC), KEY
    )


def lab_results_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number, ``position``, to the lab results, ordered by timestamp (nulls last), then id."""
    results = read_table(
        spark, data_dir, "lab_results", "result_id", KEY, LAB_CODE, "recorded_at"
    )
    return number_rows(results, ["recorded_at", "result_id"])


def lab_results_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 lab results, ordered by patient and result id."""
    results = read_table(
        spark, data_dir, "lab_results", KEY, "result_id", LAB_CODE, LAB_VALUE
    )
    return preview(results, [KEY, "result_id"])


def export_doses(
    spark: SparkSession, data_dir: str, path: str | None = None, partitions: int = 4
) -> DataFrame:
    """Write the doses to ``partitions`` Snappy-compressed Parquet files and read them back."""
    doses = read_table(spark, data_dir, "medications")
    path = path or join(create_scratch_folder(spark, "export"), "medications.parquet")
    return read_with_schema(
        spark, doses.schema, write_parquet(doses, path, partitions=partitions)
    )
