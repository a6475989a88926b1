"""Compare the built-in jobs with their DuckDB reference SQL on typical, edge-case and empty tables."""

import pytest

from cohortloom import KeyedTable, write_parquet
from cohortloom.hospital import __main__ as command_line
from cohortloom.hospital import (
    audits,
    audits_sql,
    builds,
    builds_sql,
    histories,
    histories_sql,
    records,
    records_sql,
    stays,
    stays_sql,
    studies,
    studies_sql,
    summaries,
    summaries_sql,
)
from cohortloom.hospital.tables import (
    KEY,
    RECORD_TABLES,
    filter_loaded_before,
    read_tables,
)
from cohortloom.plans.origins import FileOrigin
from tests.helpers import assert_same_table, data_folder, run_sql

JOBS = [
    (builds.cardiovascular_table, builds_sql.CARDIOVASCULAR_TABLE),
    (builds.cardiovascular_table_from_warehouse, builds_sql.CARDIOVASCULAR_TABLE),
    (builds.merged_sources, builds_sql.MERGED_SOURCES),
    (builds.renal_study_table, builds_sql.RENAL_STUDY_TABLE),
    (builds.admission_level_table, builds_sql.ADMISSION_LEVEL_TABLE),
    (builds.changes_since, builds_sql.CHANGES_SINCE_2024),
    (builds.stage_counts, builds_sql.STAGE_COUNTS),
    (builds.fetched_admissions, builds_sql.FETCHED_ADMISSIONS),
    (builds.cardiovascular_doses, builds_sql.CARDIOVASCULAR_DOSES),
    (records.patients_in_english, records_sql.PATIENTS_IN_ENGLISH),
    (records.panel_results, records_sql.PANEL_RESULTS),
    (records.flagged_diagnoses, records_sql.FLAGGED_DIAGNOSES),
    (records.flagged_doses, records_sql.FLAGGED_DOSES),
    (records.admission_dates, records_sql.ADMISSION_DATES),
    (records.lengths_of_stay, records_sql.LENGTHS_OF_STAY),
    (records.labelled_doses, records_sql.LABELLED_DOSES),
    (records.complete_pressure_readings, records_sql.COMPLETE_PRESSURE_READINGS),
    (records.filled_demographics, records_sql.FILLED_DEMOGRAPHICS),
    (records.named_lab_results, records_sql.NAMED_LAB_RESULTS),
    (records.derived_pressures, records_sql.DERIVED_PRESSURES),
    (records.readings_by_contact, records_sql.READINGS_BY_CONTACT),
    (records.lab_results_in_time_order, records_sql.LAB_RESULTS_IN_TIME_ORDER),
    (records.lab_results_preview, records_sql.LAB_RESULTS_PREVIEW),
    (records.export_doses, records_sql.EXPORTED_DOSES),
    (summaries.first_pressure_readings, summaries_sql.FIRST_PRESSURE_READINGS),
    (summaries.first_admissions, summaries_sql.FIRST_ADMISSIONS),
    (summaries.smoking_flags, summaries_sql.SMOKING_FLAGS),
    (summaries.condition_flags, summaries_sql.CONDITION_FLAGS),
    (summaries.medication_flags, summaries_sql.MEDICATION_FLAGS),
    (summaries.first_known_pressures, summaries_sql.FIRST_KNOWN_PRESSURES),
    (summaries.creatinine_from_any_source, summaries_sql.CREATININE_FROM_ANY_SOURCE),
    (summaries.high_result_flags, summaries_sql.HIGH_RESULT_FLAGS),
    (summaries.first_usable_readings, summaries_sql.FIRST_USABLE_READINGS),
    (summaries.baseline_labs, summaries_sql.BASELINE_LABS),
    (summaries.latest_labs, summaries_sql.LATEST_LABS),
    (summaries.lab_counts, summaries_sql.LAB_COUNTS),
    (summaries.lab_totals, summaries_sql.LAB_TOTALS),
    (summaries.bedside_vitals, summaries_sql.BEDSIDE_VITALS),
    (summaries.lab_matrix, summaries_sql.LAB_MATRIX),
    (histories.features_at_admission, histories_sql.FEATURES_AT_ADMISSION),
    (histories.kidney_injury_screen, histories_sql.KIDNEY_INJURY_SCREEN),
    (stays.hospital_stays, stays_sql.HOSPITAL_STAYS),
    (stays.readmissions, stays_sql.READMISSIONS),
    (stays.stay_courses, stays_sql.STAY_COURSES),
    (histories.lab_trends, histories_sql.LAB_TRENDS),
    (histories.patient_years, histories_sql.PATIENT_YEARS),
    (histories.creatinine_around_ace_start, histories_sql.CREATININE_AROUND_ACE_START),
    (histories.medication_episodes, histories_sql.MEDICATION_EPISODES),
    (audits.repeated_patient_keys, audits_sql.REPEATED_PATIENT_KEYS),
    (audits.shared_contacts, audits_sql.SHARED_CONTACTS),
    (audits.crowded_lab_cells, audits_sql.CROWDED_LAB_CELLS),
    (audits.source_quality, audits_sql.SOURCE_QUALITY),
    (audits.unmapped_values, audits_sql.UNMAPPED_VALUES),
    (audits.cohort_attrition, audits_sql.COHORT_ATTRITION),
    (audits.feature_profile, audits_sql.FEATURE_PROFILE),
    (audits.coded_events, audits_sql.CODED_EVENTS),
    (audits.heavy_patients, audits_sql.HEAVY_PATIENTS),
    (studies.baseline_characteristics, studies_sql.BASELINE_CHARACTERISTICS),
    (studies.survival_curves, studies_sql.SURVIVAL_CURVES),
    (studies.matched_controls, studies_sql.MATCHED_CONTROLS),
]
parametrize_jobs = pytest.mark.parametrize(
    "job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS]
)


@parametrize_jobs
def test_job_matches_sql_on_typical_tables(spark, job, sql):
    data_dir = data_folder("sf0.01")
    assert_same_table(job(spark, data_dir), run_sql(data_dir, sql))


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_hospital, no_broadcast, job, sql
):
    assert_same_table(job(spark, awkward_hospital), run_sql(awkward_hospital, sql))


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty_hospital, job, sql):
    assert_same_table(job(spark, empty_hospital), run_sql(empty_hospital, sql))


def test_adds_bedside_features_to_stored_table(spark, awkward_hospital, tmp_path):
    base = write_parquet(
        builds.cardiovascular_job(spark, awkward_hospital).table(),
        str(tmp_path / "base.parquet"),
    )
    extended_df = builds.add_bedside_features(
        spark, awkward_hospital, base, partitions=2
    )
    assert_same_table(
        extended_df, run_sql(awkward_hospital, builds_sql.WITH_BEDSIDE_FEATURES)
    )


def test_incremental_merge_matches_full_build(spark, awkward_hospital, tmp_path):
    tables = read_tables(spark, awkward_hospital, RECORD_TABLES)
    initial_tables = {
        name: filter_loaded_before(df, "2024-01-01") for name, df in tables.items()
    }
    target_table = KeyedTable(spark, str(tmp_path), KEY)
    target_table.replace(
        builds.cardiovascular_job(
            spark, awkward_hospital, tables=initial_tables
        ).table()
    )
    merged_df = builds.merge_loads(
        spark, awkward_hospital, target_table, since="2024-01-01"
    )
    assert_same_table(
        merged_df, run_sql(awkward_hospital, builds_sql.CARDIOVASCULAR_TABLE)
    )


def test_study_reuses_build_checkpoints(spark, awkward_hospital, tmp_path, monkeypatch):
    builds.cardiovascular_table(spark, awkward_hospital, str(tmp_path))
    monkeypatch.delattr(FileOrigin, "read")
    matches_df = studies.matched_controls(spark, awkward_hospital, str(tmp_path))
    assert_same_table(
        matches_df, run_sql(awkward_hospital, studies_sql.MATCHED_CONTROLS)
    )


def test_cli_discovers_and_runs_jobs(spark, awkward_hospital, tmp_path):
    assert {job for job, _ in JOBS} <= set(command_line.discover_jobs().values())
    path_args = [
        "--keep-in",
        str(tmp_path / "work"),
        "--output",
        str(tmp_path / "copy.parquet"),
    ]
    command_line.main(["builds.renal_study_table", awkward_hospital, *path_args])
    expected = run_sql(awkward_hospital, builds_sql.RENAL_STUDY_TABLE)
    for output_path in ("work/renal_study.parquet", "copy.parquet"):
        assert_same_table(spark.read.parquet(str(tmp_path / output_path)), expected)


def test_lab_quantiles_are_within_rank_tolerance(spark):
    data_dir = data_folder("sf0.1")
    labs_pdf = run_sql(
        data_dir, "SELECT * FROM lab_results WHERE isfinite(uitslagnumeriek)"
    ).to_pandas()
    values_by_code = labs_pdf.groupby("bepalingcode")["uitslagnumeriek"]
    estimates = audits.lab_quantiles(spark, data_dir).collect()
    assert {
        row.bepalingcode: row.n_values for row in estimates
    } == values_by_code.size().to_dict()
    for row in estimates:
        values = values_by_code.get_group(row.bepalingcode)
        tolerance = 0.001 * row.n_values + 1
        for name, quantile in audits.QUANTILES.items():
            lowest_rank = (values < row[name]).sum() + 1
            highest_rank = (values <= row[name]).sum()
            assert lowest_rank <= highest_rank
            assert (
                lowest_rank - tolerance
                <= quantile * row.n_values
                <= highest_rank + tolerance
            )


def test_code_coverage_approximates_exact_distinct_count(spark):
    data_dir = data_folder("sf0.1")
    sql = f"""
        SELECT source, code, count(*) AS n_rows, count(DISTINCT pseudo_id) AS patients
        FROM ({audits_sql.CODED_EVENTS}) WHERE pseudo_id IS NOT NULL AND code IS NOT NULL GROUP BY 1, 2
    """
    counts = (
        audits.code_coverage(spark, data_dir)
        .toPandas()
        .merge(run_sql(data_dir, sql).to_pandas(), how="outer")
    )
    assert (
        (counts.approx_patients - counts.patients).abs()
        <= (0.05 * counts.patients).clip(lower=2)
    ).all()
