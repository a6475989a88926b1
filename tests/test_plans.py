"""Tests that physical plans retain the properties required to scale."""

import re

import pytest

from cohortloom.hospital import audits, builds, histories, records, summaries
from cohortloom.operators.skew import build_bitmap_filter
from tests.helpers import data_folder, physical_plan


@pytest.fixture
def plan(spark):
    return lambda job: physical_plan(job(spark, data_folder("sf0.001")))


def test_feature_table_scans_and_shuffles_each_source_once(spark, no_broadcast):
    plan_text = physical_plan(
        builds.cardiovascular_job(spark, data_folder("sf0.001")).table()
    )
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 8
    assert not re.search("Python|InArrow|Window|loaded_at", plan_text)


def test_incremental_update_avoids_raw_record_shuffle_and_keeps_filter_pushdown(
    spark, no_broadcast
):
    job = builds.cardiovascular_job(spark, data_folder("sf0.001"))
    plan_text = physical_plan(
        job.table(restrict=build_bitmap_filter(spark.range(5), "id"))
    )
    assert (
        plan_text.count("Exchange hashpartitioning(pseudo_id")
        == plan_text.count("BroadcastHashJoin")
        == 8
    )
    assert "EqualTo(bepalingcode,RKRE;BL)" in plan_text


@pytest.mark.parametrize(
    "job", [summaries.latest_labs, summaries.lab_totals, summaries.bedside_vitals]
)
def test_pivot_uses_filter_pushdown_partial_aggregation_and_one_shuffle(plan, job):
    plan_text = plan(job)
    assert re.search(r"PushedFilters: \[[^\]]*In\(", plan_text)
    assert plan_text.count("Exchange") == 1
    assert "partial_" in plan_text and "SortAggregate" not in plan_text


def test_keep_first_uses_partial_aggregation(plan):
    plan_text = plan(summaries.first_pressure_readings)
    assert "partial_min" in plan_text and "Window" not in plan_text


def test_patient_years_uses_one_shuffle_for_three_sources(plan):
    assert plan(histories.patient_years).count("Exchange") == 1


def test_small_lookup_table_is_broadcast_without_shuffle(plan):
    plan_text = plan(records.named_lab_results)
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (builds.changes_since, 8, 8),
        (audits.source_quality, 10, 11),
        (summaries.first_known_pressures, 1, 1),
    ],
)
def test_comparisons_audits_and_branches_share_scans(
    plan, no_broadcast, job, scans, shuffles
):
    plan_text = plan(job)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        scans,
        shuffles,
    )


def test_stage_counts_do_not_rescan_sources(spark):
    assert not any(
        "sf0.001" in file
        for file in builds.stage_counts(spark, data_folder("sf0.001")).inputFiles()
    )


def test_fetched_table_pushes_down_filters_without_shuffle(spark):
    plan_text = physical_plan(
        builds.fetched_admissions(spark, data_folder("sf0.001")).filter(
            "specialisme = 'CAR'"
        )
    )
    assert (
        "Exchange" not in plan_text
        and "EqualTo(specialisme,CAR)" in plan_text
        and "admissions.parquet" in plan_text
    )
