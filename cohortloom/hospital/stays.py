"""Hospital stays, readmissions and daily timelines derived from admission registrations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cohortloom.functions.dates import ISO_FORMATS, timestamp_ntz_literal, to_timestamp
from cohortloom.hospital.tables import (
    DRUG_CODE,
    KEY,
    SYSTOLIC,
    read_creatinine_results,
    read_table,
    read_tables,
)
from cohortloom.operators.ordering import RunningAggregate, add_running_aggregates
from cohortloom.operators.periods import build_daily_timeline, merge_periods
from cohortloom.runtime import materialize

ADMITTED = "admitted_at"
DISCHARGED = "discharged_at"
HEART_RATE_ITEM = 101
END_OF_DAY = timedelta(hours=23, minutes=59, seconds=59)
READMISSION_WINDOW = timedelta(days=30)


def hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or contiguous registrations into stays, regardless of ward.

    A date-only discharge is interpreted as the end of that day. A discharge that cannot be parsed or precedes its
    admission is treated as missing, and ``discharged_at`` is null if the stay has no valid discharge.
    """
    registrations = read_table(
        spark, data_dir, "admissions", KEY, "opnamedatum", "ontslagdatum", "specialisme"
    )
    with_time, date_only = (
        to_timestamp(col("ontslagdatum"), [pattern]) for pattern in ISO_FORMATS
    )
    end_ts = coalesce(with_time, date_only + lit(END_OF_DAY))
    parsed_df = registrations.distinct().withColumns(
        {ADMITTED: to_timestamp(col("opnamedatum")), DISCHARGED: end_ts}
    )
    return merge_periods(parsed_df, KEY, ADMITTED, DISCHARGED, count="n_registrations")


def readmissions(
    spark: SparkSession, data_dir: str, records_end: str | None = None
) -> DataFrame:
    """Return each stay with the patient's next admission time and a 30-day readmission flag.

    ``readmitted`` is null if the discharge is missing, or if no readmission is observed and the records end within 30
    days of discharge. ``records_end`` sets that cutoff and defaults to the start of the latest stay.
    """
    stays = materialize(
        hospital_stays(spark, data_dir).drop("n_registrations"), "stays"
    )
    cutoff = (
        timestamp_ntz_literal(records_end)
        if records_end
        else stays.agg(F.max(ADMITTED)).scalar()
    )
    aggregates = {
        "next_admission": RunningAggregate(
            "min", col(ADMITTED), backward=True, exclusive=True
        )
    }
    window_end = col(DISCHARGED) + lit(READMISSION_WINDOW)
    readmitted = when(col("next_admission") <= window_end, 1).when(
        window_end <= cutoff, 0
    )
    return add_running_aggregates(stays, [KEY], ADMITTED, aggregates).withColumn(
        "readmitted", readmitted
    )


def stay_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily timeline per completed stay: drug count and forward-filled pressure, creatinine and heart rate."""
    pressures, readings, doses = read_tables(
        spark, data_dir, ["bp_readings", "observations", "medications"]
    ).values()
    vitals = {
        "systolic": pressures.withColumnRenamed(SYSTOLIC, "systolic"),
        "creatinine": read_creatinine_results(spark, data_dir),
        "heart_rate": readings.filter(
            col("item_code") == HEART_RATE_ITEM
        ).withColumnRenamed("reading", "heart_rate"),
    }
    drugs = {
        "n_drugs": doses.filter(~col(DRUG_CODE).isin("", "NA")).withColumnRenamed(
            DRUG_CODE, "n_drugs"
        )
    }
    stays = hospital_stays(spark, data_dir)
    return build_daily_timeline(
        stays,
        KEY,
        ADMITTED,
        DISCHARGED,
        at="recorded_at",
        carried=vitals,
        counted=drugs,
    )
