"""Tests for checkpoint reuse across runs and incremental updates to a stored table."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error

from cohortloom import FeatureJob, KeyedTable, SpecError, merge_new_rows
from cohortloom.plans.origins import FileOrigin
from tests import six_patients
from tests.helpers import assert_rows
from tests.six_patients import EXPECTED_ROWS, export_table, make_step, build_study_spec

SOURCES = list(six_patients.SOURCE_TABLES)


def make_scale_functions(factor):
    def scale(df, *, out_col):
        return df.withColumn(out_col, col(out_col) * factor)

    return {"scale": scale}


def test_rerun_reuses_checkpoints_without_reading_sources(spark, tmp_path, monkeypatch):
    spec = build_study_spec(tmp_path, ".csv")
    first_report = FeatureJob(spark, spec).run()
    monkeypatch.delattr(FileOrigin, "read")
    second_report = FeatureJob(spark, spec).run()
    assert (first_report.built, second_report.built, second_report.reused) == (
        SOURCES,
        [],
        SOURCES,
    )
    assert (second_report.stages, second_report.unreadable_dates) == (
        first_report.stages,
        first_report.unreadable_dates,
    )
    assert_rows(spark.read.parquet(second_report.output_path), EXPECTED_ROWS)


def test_failed_run_preserves_completed_checkpoints(spark, tmp_path):
    spec = build_study_spec(tmp_path)
    spec["PreTransforms"]["creatinine"] = make_step("scale")
    with pytest.raises(Exception, match="power cut"):
        FeatureJob(
            spark,
            spec,
            transforms=make_scale_functions(raise_error("power cut").cast("int")),
        ).run()
    report = FeatureJob(spark, spec, transforms=make_scale_functions(1)).run()
    assert report.built == ["LAB"]
    assert_rows(spark.read.parquet(report.output_path), EXPECTED_ROWS)


def test_corrupt_checkpoints_are_rebuilt(spark, tmp_path):
    spec = build_study_spec(tmp_path)
    output_dir = tmp_path / "out"
    assert FeatureJob(spark, spec).checkpoint(SOURCES[:5]).built == SOURCES[:5]
    (output_dir / "STAYS_preprocessed.parquet" / "_manifest.json").unlink()
    next((output_dir / "SMOKING_preprocessed.parquet").glob("part-*")).unlink()
    (output_dir / "WEIGHT_preprocessed.parquet" / "_manifest.json").write_text(
        '{"finger'
    )
    report = FeatureJob(spark, spec).run()
    assert report.reused == ["PEOPLE", "PRESSURE"]
    assert_rows(spark.read.parquet(report.output_path), EXPECTED_ROWS)


def test_changes_invalidate_only_affected_checkpoints(spark, tmp_path):
    spec = build_study_spec(tmp_path)
    spec["PreTransforms"]["creatinine"] = make_step("scale")
    FeatureJob(spark, spec, transforms=make_scale_functions(1)).run()

    def get_stale_sources(overrides, factor=1):
        return (
            FeatureJob(spark, spec | overrides, transforms=make_scale_functions(factor))
            .check()
            .built
        )

    assert get_stale_sources({"final_cols": ["BMI"], "MergedTransforms": {}}) == []
    assert get_stale_sources({}, factor=2) == ["LAB"]
    assert get_stale_sources({"PEOPLE.parquet": ["ID", "SEX", "BORN", "DIED"]}) == [
        "PEOPLE"
    ]
    assert get_stale_sources(
        {
            "PreTransforms": spec["PreTransforms"]
            | {"BMI": make_step("keepfirst", sort_col="BMI")}
        }
    ) == ["WEIGHT"]
    assert get_stale_sources({"TableOptions": {"LAB.parquet": {"agg": "first"}}}) == [
        "LAB"
    ]
    assert get_stale_sources({"dates": {"trim": True}}) == ["PEOPLE", "STAYS"]

    export_table(
        pa.table({"ID": ["p5"], "SMOKES": ["Ja"]}), tmp_path / "SMOKING.parquet"
    )
    report = FeatureJob(spark, spec, transforms=make_scale_functions(1)).run()
    assert report.built == ["SMOKING"]
    assert_rows(
        spark.read.parquet(report.output_path).filter("Smokes = 1").select("ID"),
        [("p5",)],
    )


def test_warehouse_checkpoint_is_reused_only_when_version_matches(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")

    def reuses_checkpoint(**options):
        spec = {"preprocessing": str(tmp_path), "numbers": ["id"], "final_cols": []}
        return bool(
            FeatureJob(spark, spec | {"TableOptions": {"numbers": options}})
            .run()
            .reused
        )

    assert [
        reuses_checkpoint(),
        reuses_checkpoint(),
        reuses_checkpoint(version="a"),
        reuses_checkpoint(version="a"),
        reuses_checkpoint(version="b"),
    ] == [0, 0, 0, 1, 0]


def test_checkpoints_can_be_disabled(spark, tmp_path):
    report = FeatureJob(
        spark, build_study_spec(tmp_path) | {"checkpoints": False}
    ).run()
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "preprocessed.parquet"
    ]
    assert_rows(spark.read.parquet(report.output_path), EXPECTED_ROWS)


@pytest.mark.parametrize("joins", ["broadcast", "no_broadcast"])
def test_merge_inserts_updates_and_deletes_only_affected_patients(
    request, spark, tmp_path, joins
):
    if joins == "no_broadcast":
        request.getfixturevalue(joins)
    spec = build_study_spec(tmp_path)
    target_table = KeyedTable(spark, str(tmp_path / "stored"), "ID")
    target_table.replace(FeatureJob(spark, spec).table())
    late_rows = {
        "PRESSURE": pa.table(
            {"ID": ["p6", None], "VISIT": [70, 1], "SYSTOLIC": [160.0, 1.0]}
        ),
        "WEIGHT": pa.table({"ID": ["p1", "p2"], "VISIT": [1, 1], "BMI": [None, 35.0]}),
    }
    for name, rows in late_rows.items():
        export_table(
            pa.concat_tables([six_patients.table(name), rows]),
            tmp_path / f"{name}.parquet",
        )
    job = FeatureJob(spark, spec)
    for _ in range(2):
        merge_new_rows(
            job,
            target_table,
            {name: spark.createDataFrame(rows) for name, rows in late_rows.items()},
        )
        assert_rows(target_table.read(), job.table().collect())
    assert_rows(
        target_table.read().select("ID", "BMI"),
        [("p2", 35.0), ("p3", 24.0), ("p5", 21.0), ("p6", 29.0)],
    )
    all_versions_df = spark.read.option("mergeSchema", True).parquet(
        str(tmp_path / "stored" / "data" / "*")
    )
    assert_rows(
        all_versions_df.filter("_version > 0").select("ID").distinct(),
        [("p1",), ("p2",), ("p6",)],
    )


def test_merge_rejects_source_that_allows_duplicate_keys(spark, tmp_path):
    job = FeatureJob(
        spark,
        build_study_spec(tmp_path)
        | {"TableOptions": {"STAYS.parquet": {"allow_repeats": True}}},
    )
    with pytest.raises(SpecError, match="STAYS"):
        merge_new_rows(job, KeyedTable(spark, str(tmp_path / "stored"), "ID"), {})
