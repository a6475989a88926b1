"""Analyses of the cohort in the main feature table.

Pass a build's ``output_dir`` to reuse its checkpoints; otherwise, each analysis reads the source exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log, when

from cohortloom.functions.dates import SECONDS_PER_DAY, timestamp_ntz_literal
from cohortloom.functions.flags import as_flag, first_matching_label
from cohortloom.functions.missing import finite_or_null
from cohortloom.hospital import builds
from cohortloom.hospital.tables import KEY, SYSTOLIC, load_bundled_spec
from cohortloom.models import clusters, crossfit, propensity, survival
from cohortloom.operators.cleaning import drop_missing, fill_missing
from cohortloom.operators.matching import match_nearest
from cohortloom.operators.statistics import describe_groups
from cohortloom.plans.job import FeatureJob

AGE = "ageatopname"
END_OF_RECORDS = "2025-01-01"

# Inclusive bounds. Out-of-range values are assumed to be sentinels or data entry errors.
PLAUSIBLE_RANGES = {
    AGE: (0, 120),
    "bmi": (10, 80),
    SYSTOLIC: (50, 300),
    "creatinine": (10, 2000),
}

VITALS = (AGE, "bmi", SYSTOLIC)
RISK_FACTORS = ("geslacht", AGE, "ishuidigeroker", "bmi", "diabetes", SYSTOLIC)
TREATMENTS = ("ace", "beta")

# Only patients first admitted before the cutoff date have complete follow-up over the mortality horizon.
MORTALITY_HORIZON_DAYS = 1095
LAST_FULL_FOLLOW_UP = "2022-01-01"


def _apply_plausible_ranges(cohort: DataFrame, *names: str) -> DataFrame:
    for name in names:
        cohort = cohort.filter(col(name).between(*PLAUSIBLE_RANGES[name]))
    return cohort


def _add_follow_up(cohort: DataFrame) -> DataFrame:
    return survival.add_follow_up(
        cohort,
        start="opnamedatum",
        event_at="overlijdensdatum",
        censored_at=END_OF_RECORDS,
    )


def _model_inputs(*names: str) -> list[Column]:
    """Build two finite inputs per feature: its value (0 if missing or out of range) and a missing indicator."""
    inputs = []
    for name in names:
        value = when(col(name).between(*PLAUSIBLE_RANGES.get(name, (0, 1))), col(name))
        scaled = log(value) if name == "creatinine" else value
        inputs += [coalesce(scaled, lit(0)), as_flag(value.isNull())]
    return inputs


def baseline_characteristics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute baseline characteristics (Table 1): patient counts, proportions and exact medians by treatment."""
    ace, beta = (col(name) == 1 for name in TREATMENTS)
    groups = {
        "both": ace & beta,
        "ace_only": ace,
        "beta_only": beta,
        "neither": ~ace & ~beta,
    }
    return describe_groups(
        builds.load_cohort(spark, data_dir, output_dir).withColumn(
            "treatment", first_matching_label(groups, "no_record")
        ),
        "treatment",
        count="n_patients",
        means={
            "share_female": "geslacht",
            "share_smoker": "ishuidigeroker",
            "share_diabetes": "diabetes",
        },
        medians={
            "median_age": AGE,
            "median_bmi": "bmi",
            "median_systolic": SYSTOLIC,
            "median_creatinine": "creatinine",
        },
    )


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival from first admission for all admitted patients, stratified by diabetes."""
    patients = FeatureJob(
        spark, load_bundled_spec("survival", absolute_path=data_dir)
    ).table()
    return survival.kaplan_meier(_add_follow_up(patients), "diabetes", events="deaths")


def hazard_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate mortality hazard ratios for each risk factor and drug class with a ridge-penalised Cox model."""
    cohort = _apply_plausible_ranges(
        builds.load_cohort(
            spark, data_dir, output_dir, ["opnamedatum", "overlijdensdatum"]
        ),
        *VITALS,
    )
    follow_up_df = _add_follow_up(fill_missing(cohort, dict.fromkeys(TREATMENTS, 0)))
    estimates = survival.cox_hazard_ratios(follow_up_df, [*RISK_FACTORS, *TREATMENTS])
    return estimates.withColumnRenamed("n_subjects", "n_patients")


def matched_controls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each ACE inhibitor user to the nearest non-user by systolic pressure, within sex/age/diabetes strata."""
    cohort = builds.load_cohort(spark, data_dir, output_dir)
    strata = ["geslacht", AGE, "diabetes"]
    matches = match_nearest(
        cohort, KEY, is_case=col("ace") == 1, strata=strata, value=SYSTOLIC
    )
    return matches.withColumnRenamed("gap", "systolic_gap")


def _ace_weighted_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    cohort = _apply_plausible_ranges(
        builds.load_cohort(spark, data_dir, output_dir), *VITALS
    ).select(KEY, "ace", *RISK_FACTORS)
    return propensity.propensity_weights(cohort, "ace", RISK_FACTORS)


def ace_propensity_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each patient's ACE inhibitor propensity score and the weight that balances users and non-users."""
    return _ace_weighted_cohort(spark, data_dir, output_dir).select(
        KEY, "ace", "propensity", "weight"
    )


def ace_covariate_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure covariate balance between ACE inhibitor users and non-users, before and after weighting."""
    return propensity.covariate_balance(
        _ace_weighted_cohort(spark, data_dir, output_dir), "ace", RISK_FACTORS
    )


def mortality_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each patient's outcome and out-of-sample risk for death within three years of first admission."""
    cohort = (
        _apply_plausible_ranges(
            drop_missing(
                builds.load_cohort(spark, data_dir, output_dir, ["opnamedatum"]),
                "geslacht",
            ),
            *VITALS,
        )
        .filter(col("opnamedatum") < timestamp_ntz_literal(LAST_FULL_FOLLOW_UP))
        .filter(col("time").isNull() | (col("time") >= 0))
        .withColumn(
            "died", as_flag(col("time") <= MORTALITY_HORIZON_DAYS * SECONDS_PER_DAY)
        )
    )
    inputs = _model_inputs(*RISK_FACTORS, *TREATMENTS, "creatinine")
    return crossfit.cross_fitted_risk(cohort, KEY, "died", inputs).select(
        KEY, "died", "risk"
    )


def imputed_creatinine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ``observed`` and out-of-sample ``predicted`` creatinine per patient, and coalesce them into ``filled``."""
    cohort = builds.load_cohort(spark, data_dir, output_dir).withColumn(
        "observed", finite_or_null(col("creatinine"))
    )
    inputs = _model_inputs(*RISK_FACTORS, *TREATMENTS)
    imputed_df = crossfit.impute_positive(
        cohort, KEY, "observed", inputs, PLAUSIBLE_RANGES["creatinine"]
    )
    return imputed_df.select(
        KEY, "observed", "predicted", coalesce("observed", "predicted").alias("filled")
    )


def patient_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign patients to five clusters based on age, BMI and blood pressure."""
    return clusters.cluster(
        _apply_plausible_ranges(
            builds.load_cohort(spark, data_dir, output_dir), *VITALS
        ),
        KEY,
        VITALS,
        k=5,
    )


def similar_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each patient's five nearest neighbours by age, BMI, blood pressure and creatinine."""
    cohort = _apply_plausible_ranges(
        builds.load_cohort(spark, data_dir, output_dir), *PLAUSIBLE_RANGES
    )
    return clusters.most_similar(cohort, KEY, list(PLAUSIBLE_RANGES), k=5)
