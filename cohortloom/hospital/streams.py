"""Streaming jobs that incrementally update tables as export files arrive.

Each job processes the files added since its last run with the same ``state_dir`` and returns the updated table.
Without a ``state_dir``, it starts with empty state in a scratch directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.filesystem import join
from cohortloom.functions.names import ColumnNames
from cohortloom.hospital.builds import cardiovascular_job
from cohortloom.hospital.summaries import lab_panel
from cohortloom.hospital.tables import (
    CONTACT,
    DRUG_CODE,
    KEY,
    LAB_CODE,
    LAB_VALUE,
    RECORD_TABLES,
    SYSTOLIC,
    stream_table,
)
from cohortloom.operators.cleaning import drop_missing
from cohortloom.operators.reductions import flag_codes, keep_earliest
from cohortloom.presets import DRUG_CLASSES
from cohortloom.runtime import read_with_schema, create_scratch_folder
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.feature_table import stream_feature_table
from cohortloom.streaming.operators import (
    DEFAULT_SALT_BUCKETS,
    daily_feed_counts,
    join_feeds,
)
from cohortloom.streaming.sinks import LandingZone, append_stream, upsert_stream

WATERMARK_DELAY = timedelta(hours=48)


def _get_state_paths(spark: SparkSession, state_dir: str | None) -> tuple[str, str]:
    base_dir = state_dir or create_scratch_folder(spark, "stream")
    return join(base_dir, "table"), join(base_dir, "progress")


def _upsert_stream(
    aggregated_df: DataFrame, keys: ColumnNames, state_dir: str | None
) -> DataFrame:
    path, checkpoint_dir = _get_state_paths(aggregated_df.sparkSession, state_dir)
    table = KeyedTable(aggregated_df.sparkSession, path, keys)
    upsert_stream(aggregated_df, table, checkpoint_dir).awaitTermination()
    return table.read()


def land_lab_results(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> LandingZone:
    """Ingest and deduplicate lab results, quarantining rows with a null patient id or test code."""
    path, checkpoint_dir = _get_state_paths(spark, state_dir)
    results = stream_table(spark, data_dir, "lab_results").select(
        "result_id", KEY, LAB_CODE, LAB_VALUE, "recorded_at"
    )
    rejection_rules = {
        "no patient": col(KEY).isNull(),
        "no test code": col(LAB_CODE).isNull(),
    }
    landing_zone = LandingZone(results, path, "result_id", rejection_rules)
    landing_zone.start(checkpoint_dir).awaitTermination()
    return landing_zone


def clean_lab_results(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run :func:`land_lab_results` and return the accepted rows."""
    return land_lab_results(spark, data_dir, state_dir).accepted()


def latest_labs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's latest value per panel test. Missing or redelivered older values never overwrite it."""
    return _upsert_stream(
        lab_panel(stream_table(spark, data_dir, "lab_results"), "last"), KEY, state_dir
    )


def medication_flags(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's ACE inhibitor and beta blocker flags, based on all doses ingested so far."""
    doses = stream_table(spark, data_dir, "medications")
    return _upsert_stream(
        flag_codes(doses, KEY, DRUG_CODE, DRUG_CLASSES), KEY, state_dir
    )


def first_admissions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Each patient's earliest readable admission date, which moves back when an older one arrives late."""
    admissions = drop_missing(stream_table(spark, data_dir, "admissions"), KEY).select(
        KEY, "opnamedatum"
    )
    return _upsert_stream(keep_earliest(admissions, KEY, "opnamedatum"), KEY, state_dir)


def daily_lab_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Monitor the lab stream by counting results, missing values and late arrivals per day and test."""
    counts = daily_feed_counts(
        stream_table(spark, data_dir, "lab_results"),
        identity="result_id",
        code=LAB_CODE,
        value=LAB_VALUE,
        at="recorded_at",
        arrived_at="loaded_at",
        late_after=WATERMARK_DELAY,
    )
    return _upsert_stream(counts, ["day", LAB_CODE], state_dir)


def contact_vitals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    lanes: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join the BMI and systolic pressure streams into distinct pairs per visit, regardless of arrival order.

    Each visit's values are deduplicated before the join and spread over ``lanes * lanes`` salt buckets. The bucket
    count is fixed on the first run; changing it requires a new ``state_dir``.
    """
    path, checkpoint_dir = _get_state_paths(spark, state_dir)
    bmi = stream_table(spark, data_dir, "bmi_readings").select(KEY, CONTACT, "bmi")
    pressures = stream_table(spark, data_dir, "bp_readings").select(
        KEY, CONTACT, SYSTOLIC
    )
    pairs = join_feeds(bmi, pressures, [KEY, CONTACT], lanes, checkpoint_dir)
    append_stream(pairs, path, checkpoint_dir).awaitTermination()
    return read_with_schema(spark, pairs.schema, path)


def cardiovascular_table(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the main feature table using the batch job's spec, reading its seven record sources as streams."""
    path, checkpoint_dir = _get_state_paths(spark, state_dir)
    streams = {name: stream_table(spark, data_dir, name) for name in RECORD_TABLES}
    table = KeyedTable(spark, path, KEY)
    stream_feature_table(
        cardiovascular_job(spark, data_dir, tables=streams), table, checkpoint_dir
    ).awaitTermination()
    return table.read()
