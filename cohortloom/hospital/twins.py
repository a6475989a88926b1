"""Patient similarity search: find each patient's nearest neighbours ("twins") from their full record history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    timestamp_add,
    trim,
    try_divide,
    when,
)

from cohortloom.functions.dates import (
    ISO_FORMATS,
    is_unparseable,
    timestamp_ntz_literal,
    to_timestamp,
)
from cohortloom.functions.flags import as_flag
from cohortloom.hospital.tables import (
    DIAGNOSIS,
    DIASTOLIC,
    DRUG_CODE,
    FEATURE_SOURCES,
    KEY,
    LAB_CODE,
    LAB_VALUE,
    SYSTOLIC,
    read_tables,
)
from cohortloom.models.embedding import learn_embedding, measurements, occurrences
from cohortloom.operators.cleaning import fill_missing
from cohortloom.operators.joins import look_up, union_tables
from cohortloom.operators.neighbours import nearest_neighbours
from cohortloom.runtime import materialize

RECORDED_AT = "recorded_at"

# Matches a word or number of any length, including internal dots, as in c.v.a. and E11.9.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:\.[\p{L}\p{M}\p{N}]++)*+"

# ATC level 3 prefix, such as C07A for beta blockers. Used alongside the full code so similar drugs share a feature.
DRUG_GROUP_PATTERN = r"^[a-z]\d\d[a-z](?=.)"

DEATH_DATE_FORMATS = (*ISO_FORMATS, "dd-MM-yyyy")
SEARCH_SLACK = 1.0


def _normalize_label(name: str) -> Column:
    label = lower(trim(name))
    return when(~label.isin("", "na"), label)


def _read_histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the patients table and the eight record tables, with each record's event time in ``recorded_at``."""
    tables = read_tables(spark, data_dir, [*FEATURE_SOURCES, "observations"])
    return tables | {
        "admissions": tables["admissions"].withColumn(
            RECORDED_AT, to_timestamp(col("opnamedatum"))
        )
    }


def _embed_patients(tables: Mapping[str, DataFrame]) -> DataFrame:
    diagnosis_words = explode(
        array_distinct(regexp_extract_all(lower(DIAGNOSIS), lit(WORD_PATTERN), 0))
    )
    drug_codes = explode(
        array(
            _normalize_label(DRUG_CODE),
            regexp_substr(_normalize_label(DRUG_CODE), lit(DRUG_GROUP_PATTERN)),
        )
    )
    feature_blocks = [
        occurrences(tables["patients"], KEY, _normalize_label("geslacht")),
        measurements(tables["patients"], KEY, "geboortejaar"),
        occurrences(
            tables["admissions"],
            KEY,
            coalesce(_normalize_label("specialisme"), lit("")),
            RECORDED_AT,
        ),
        occurrences(
            tables["smoking_records"],
            KEY,
            _normalize_label("ishuidigeroker"),
            RECORDED_AT,
        ),
        measurements(tables["bmi_readings"], KEY, "bmi", at=RECORDED_AT),
        union_tables(
            measurements(tables["bp_readings"], KEY, pressure_col, at=RECORDED_AT)
            for pressure_col in (SYSTOLIC, DIASTOLIC)
        ),
        occurrences(tables["diagnoses"], KEY, diagnosis_words, RECORDED_AT),
        occurrences(tables["medications"], KEY, drug_codes, RECORDED_AT),
        measurements(tables["lab_results"], KEY, LAB_VALUE, LAB_CODE, RECORDED_AT),
        measurements(tables["observations"], KEY, "reading", "item_code", RECORDED_AT),
    ]
    return learn_embedding(tables["patients"], KEY, feature_blocks)


def patient_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding per patient from demographics, specialties, smoking, vitals, diagnoses, drugs and lab tests.

    Every code and diagnosis word is weighted by frequency and recency. The date of death is excluded.
    """
    return _embed_patients(_read_histories(spark, data_dir))


def patient_twins(
    spark: SparkSession, data_dir: str, twins: int = 5, slack: float = SEARCH_SLACK
) -> DataFrame:
    """Return each patient's nearest neighbours by embedding, with ``rank``, ``neighbour_id`` and ``distance``.

    Each distance is at most ``1 + slack`` times that of the true neighbour of the same rank. The default gives about
    98% recall. A slack of 0 makes the search exact, at several times the cost.
    """
    return nearest_neighbours(
        patient_embeddings(spark, data_dir), KEY, "embedding", twins, slack=slack
    )


def twin_mortality(
    spark: SparkSession,
    data_dir: str,
    index_date: str = "2021-01-01",
    horizon_years: int = 3,
    twins: int = 20,
    slack: float = SEARCH_SLACK,
) -> DataFrame:
    """Estimate mortality as the share of a patient's neighbours who died within ``horizon_years`` of ``index_date``.

    The cohort is all patients not known to have died before the index date, matched only on records before that date.
    ``died`` is the patient's own outcome, or null if their date of death cannot be parsed. ``n_twins`` counts the
    neighbours with a known outcome. The horizon should end within the period covered by the data.
    """
    tables = _read_histories(spark, data_dir)
    index_ts = timestamp_ntz_literal(index_date)
    raw_death_date = col("overlijdensdatum")
    death_ts = to_timestamp(raw_death_date, DEATH_DATE_FORMATS)
    died = when(
        ~is_unparseable(raw_death_date, death_ts),
        as_flag(death_ts < timestamp_add("YEAR", lit(horizon_years), index_ts)),
    )
    alive_patients = tables.pop("patients").filter(
        death_ts.isNull() | (death_ts >= index_ts)
    )
    outcomes = alive_patients.select(KEY, died.alias("died"))

    pre_index_tables = {
        name: df.filter(col(RECORDED_AT) < index_ts) for name, df in tables.items()
    }
    outcome_counts = outcomes.groupBy(KEY).agg(
        count("died").alias("known"), F.sum("died").alias("died")
    )
    # Join outcomes once per patient and carry them through the search to avoid a join on the neighbour pairs.
    cohort = materialize(
        look_up(
            _embed_patients(pre_index_tables | {"patients": alive_patients}),
            outcome_counts,
            KEY,
            ["known", "died"],
        ),
        "twin-cohort",
    )
    neighbours = nearest_neighbours(
        cohort, KEY, "embedding", twins, slack=slack, carry=["known", "died"]
    )
    known_count = F.sum("neighbour_known")
    death_count = F.sum("neighbour_died")
    mortality_rates = neighbours.groupBy(KEY).agg(
        known_count.alias("n_twins"),
        try_divide(death_count, known_count).alias("share_of_twins_died"),
    )
    return fill_missing(outcomes.join(mortality_rates, KEY, "left"), {"n_twins": 0})
