"""Tests that streaming results match batch results regardless of arrival order, batching or restarts."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from cohortloom import (
    FeatureJob,
    KeyedTable,
    SpecError,
    read_feed,
    stream_feature_table,
)
from cohortloom.hospital import builds_sql, streams, streams_sql, summaries_sql
from cohortloom.hospital.tables import RECORD_TABLES
from cohortloom.streaming.feeds import STATE_DEFAULTS
from cohortloom.streaming.operators import join_feeds
from tests import six_patients
from tests.helpers import assert_rows, assert_same_table, run_sql, settings

STREAMS = [
    (streams.clean_lab_results, streams_sql.CLEAN_LAB_RESULTS),
    (streams.latest_labs, summaries_sql.LATEST_LABS),
    (streams.medication_flags, summaries_sql.MEDICATION_FLAGS),
    (streams.first_admissions, streams_sql.FIRST_ADMISSIONS),
    (streams.daily_lab_counts, streams_sql.DAILY_LAB_COUNTS),
    (streams.contact_vitals, streams_sql.CONTACT_VITALS),
    (streams.cardiovascular_table, builds_sql.CARDIOVASCULAR_TABLE),
]
parametrize_streams = pytest.mark.parametrize(
    "stream, sql", STREAMS, ids=[stream.__name__ for stream, _ in STREAMS]
)


class MicroBatchSource:
    """File source that delivers each record table in three batches. Rows are shuffled, so duplicates span batches."""

    def __init__(self, hospital_dir: str, base_dir: Path):
        self.hospital = Path(hospital_dir)
        self.folder = str(base_dir / "inbox")
        self.state = str(base_dir / "state")
        for name in RECORD_TABLES:
            Path(self.folder, f"{name}.parquet").mkdir(parents=True)
        shutil.copy(self.hospital / "patients.parquet", self.folder)

    def deliver(self, batch_index: int) -> None:
        for name in RECORD_TABLES:
            rows = pq.read_table(self.hospital / f"{name}.parquet")
            pq.write_table(
                rows[batch_index::3],
                Path(self.folder, f"{name}.parquet", f"{batch_index}.parquet"),
            )


@pytest.fixture
def inbox(awkward_hospital, tmp_path):
    return MicroBatchSource(awkward_hospital, tmp_path)


@parametrize_streams
def test_stream_matches_batch_result_after_each_micro_batch_and_replay(
    spark, inbox, stream, sql
):
    assert stream(spark, inbox.folder, inbox.state).count() == 0
    for batch_index in range(3):
        inbox.deliver(batch_index)
        assert_same_table(
            stream(spark, inbox.folder, inbox.state), run_sql(inbox.folder, sql)
        )
        if batch_index == 1:
            # Simulate a crash between writing this batch and recording it in the commit log.
            for commit_file in ("1", ".1.crc"):
                Path(inbox.state, "progress", "commits", commit_file).unlink()
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_batch_is_applied_exactly_once_after_failed_commit(spark, inbox, monkeypatch):
    inbox.deliver(0)
    committed_rows = streams.daily_lab_counts(
        spark, inbox.folder, inbox.state
    ).collect()
    inbox.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_commit", lambda *_, **__: 1 / 0)
        streams.daily_lab_counts(spark, inbox.folder, inbox.state)
    assert_rows(
        KeyedTable(spark, f"{inbox.state}/table", ["day", "bepalingcode"]).read(),
        committed_rows,
    )
    counts_df = streams.daily_lab_counts(spark, inbox.folder, inbox.state)
    assert_same_table(counts_df, run_sql(inbox.folder, streams_sql.DAILY_LAB_COUNTS))


def test_invalid_lab_results_are_quarantined_once_with_reason(spark, awkward_hospital):
    expected_sql = """
        SELECT DISTINCT result_id, CASE WHEN pseudo_id IS NULL THEN 'no patient' ELSE 'no test code' END AS reason
        FROM lab_results WHERE pseudo_id IS NULL OR bepalingcode IS NULL
    """
    quarantined_df = streams.land_lab_results(spark, awkward_hospital).quarantined()
    assert_same_table(
        quarantined_df.select("result_id", "reason"),
        run_sql(awkward_hospital, expected_sql),
    )


@pytest.mark.parametrize("lanes", [1, 3])
def test_salt_bucket_count_does_not_change_join_result(frame, lanes):
    left_df = frame("k int, a int", [(1, 1), (1, 1), (2, 1)])
    right_df = frame("k int, b int", [(1, n) for n in range(9)])
    assert_rows(
        join_feeds(left_df, right_df, ["k"], lanes), [(1, 1, n) for n in range(9)]
    )


def test_restart_with_different_salt_bucket_count_is_rejected_without_data_loss(
    spark, inbox
):
    inbox.deliver(0)
    streams.contact_vitals(spark, inbox.folder, inbox.state)
    inbox.deliver(1)
    with pytest.raises(SpecError, match="lanes=3"):
        streams.contact_vitals(spark, inbox.folder, inbox.state, lanes=4)
    joined_df = streams.contact_vitals(spark, inbox.folder, inbox.state)
    assert_same_table(joined_df, run_sql(inbox.folder, streams_sql.CONTACT_VITALS))


def test_join_distributes_hot_key_across_partitions_by_default(spark):
    left_df, right_df = (
        spark.range(100).select(lit(1).alias("k"), col("id").alias(name))
        for name in "ab"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        partition_sizes = dict(
            join_feeds(left_df, right_df, ["k"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ).values()
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 5_000


def test_stream_feature_table_applies_inserts_updates_and_deletes(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    pq.write_table(six_patients.table("WEIGHT"), tmp_path / "feed" / "0.parquet")
    stream_df = read_feed(
        spark,
        str(tmp_path / "feed"),
        "ID string, VISIT long, BMI double",
        max_batch_files=1,
    )
    job = FeatureJob(
        spark, six_patients.build_study_spec(tmp_path), tables={"WEIGHT": stream_df}
    )
    target_table = KeyedTable(spark, str(tmp_path / "stored"), "ID")
    query = stream_feature_table(
        job, target_table, str(tmp_path / "progress"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(target_table.read(), six_patients.EXPECTED_ROWS)
        late_rows = pa.table(
            {"ID": ["p1", "p2", "p4"], "VISIT": [1, 1, 1], "BMI": [None, 35.0, 20.0]}
        )
        pq.write_table(late_rows, tmp_path / "1.parquet")
        (tmp_path / "1.parquet").rename(tmp_path / "feed" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        target_table.read().select("ID", "BMI"),
        [("p2", 35.0), ("p3", 24.0), ("p4", 20.0), ("p5", 21.0)],
    )


def test_streaming_source_requires_reduction(spark, tmp_path):
    stream_df = read_feed(
        spark, str(tmp_path), "ID string, BORN int, SEX string, DIED string"
    )
    job = FeatureJob(
        spark, six_patients.build_study_spec(tmp_path), tables={"PEOPLE": stream_df}
    )
    with pytest.raises(SpecError, match="must end in a reduction"):
        stream_feature_table(
            job,
            KeyedTable(spark, str(tmp_path / "stored"), "ID"),
            str(tmp_path / "progress"),
        )
