import copy
import json
from pathlib import Path

import pyarrow as pa
import pytest

from cohortloom import (
    FeatureJob,
    RepeatedKeyError,
    SpecError,
    UnknownColumnError,
    build_feature_table,
)
from cohortloom.__main__ import main
from cohortloom.plans.spec import parse_spec
from tests import six_patients
from tests.helpers import assert_rows, settings
from tests.six_patients import (
    EXPECTED_COLUMNS,
    EXPECTED_ROWS,
    export_table,
    make_step,
    build_study_spec,
)


def built(spark, spec, **options):
    return spark.read.parquet(build_feature_table(spark, spec, **options))


@pytest.fixture
def warehouse_study(spark, tmp_path):
    for name in six_patients.SOURCE_TABLES:
        spark.createDataFrame(six_patients.table(name)).createOrReplaceTempView(name)
    return build_study_spec(tmp_path, "") | {"TableOptions": {"LAB": {"sequence": "n"}}}


@pytest.mark.parametrize("suffix", [".parquet", ".csv", ".csv.gz", ".feather"])
def test_builds_expected_table_from_each_file_format(spark, tmp_path, suffix):
    (tmp_path / "spec.json").write_text(json.dumps(build_study_spec(tmp_path, suffix)))
    path = build_feature_table(spark, tmp_path / "spec.json")
    assert path == str(tmp_path / "out" / "preprocessed.parquet")
    assert spark.read.parquet(path).columns == EXPECTED_COLUMNS
    assert_rows(spark.read.parquet(path), EXPECTED_ROWS)


def test_column_names_ignore_case_when_spark_is_case_sensitive(spark, tmp_path):
    with settings(spark, {"spark.sql.caseSensitive": True}):
        assert_rows(
            FeatureJob(spark, build_study_spec(tmp_path)).table(), EXPECTED_ROWS
        )


def test_run_reports_stage_sizes_and_unparseable_dates_without_mutating_spec(
    spark, tmp_path
):
    spec = build_study_spec(tmp_path)
    original_spec = copy.deepcopy(spec)
    job = FeatureJob(spark, spec)
    report = job.run()
    assert spec == original_spec
    assert report.unreadable_dates == {"PEOPLE.died": 0, "STAYS.admitted": 1}
    assert report.stages["final"] == {"rows": 4, "columns": 11}
    stage_sizes = {
        stage: {"rows": rows, "columns": columns}
        for stage, rows, columns in job.stage_counts().collect()
    }
    assert {
        stage: size
        for stage, size in stage_sizes.items()
        if not stage.startswith("load")
    } == report.stages
    assert (
        json.loads((Path(report.output_path) / "_report.json").read_text())["stages"]
        == report.stages
    )


def test_strict_date_parsing_fails_on_invalid_date(spark, tmp_path):
    with pytest.raises(Exception, match="2001-02-30"):
        build_feature_table(
            spark, build_study_spec(tmp_path) | {"dates": {"strict": True}}
        )


def test_default_output_path_uses_job_name(tmp_path):
    spec = parse_spec(
        build_study_spec(tmp_path) | {"preprocessing": None, "name": "trial"}
    )
    assert (
        spec.path_of(spec.output_file) == "data/trial/preprocessed/preprocessed.parquet"
    )


@pytest.mark.parametrize(
    "change, error, complaint",
    [
        ({"final_cols": None}, SpecError, "final_cols"),
        ({"final_cols": ["height"]}, UnknownColumnError, "height"),
        ({"absolute_path": None}, SpecError, "absolute_path"),
        ({"preprocessing": None}, SpecError, "name or a preprocessing"),
        ({"SMOKING.parquet": ["ID", "SMOKES", "DRINKS"]}, UnknownColumnError, "DRINKS"),
        (
            {"LAB.parquet": ["ID", "TEST", {"RESULT": [], "N": []}]},
            SpecError,
            "must be",
        ),
        (
            {"LAB.parquet": ["ID", "TEST", {"RESULT": ["RKRE;BL"]}]},
            SpecError,
            "must be",
        ),
        ({"PreTransforms": {"Smokez": make_step("dropna")}}, SpecError, "Smokez"),
        (
            {"MergedTransforms": {"x": make_step("magic")}},
            SpecError,
            "known ones are.*keepfirst",
        ),
        (
            {"MergedTransforms": {"x": make_step("chain", funcs=["magic"])}},
            SpecError,
            "magic",
        ),
        (
            {"MergedTransforms": {"x": make_step("diff", begin="a", end="b")}},
            SpecError,
            "Wrong arguments",
        ),
        (
            {"MergedTransforms": {"x": make_step("diff", start="a", end="BMI")}},
            UnknownColumnError,
            "'a'",
        ),
        ({"TableOptions": {"LAB.parquet": {"agg": "median"}}}, SpecError, "median"),
        (
            {"TableOptions": {"LAB.parquet": {"allow_repeat": True}}},
            SpecError,
            "allow_repeat",
        ),
        (
            {"TableOptions": {"STAYS.parquet": {"query": "SELECT 1"}}},
            SpecError,
            "query",
        ),
        ({"TableOptions": {"LAB": {}}}, SpecError, "TableOptions"),
        ({"dates": {"strikt": True}}, SpecError, "strikt"),
        ({"output_file": "LAB_preprocessed.parquet"}, SpecError, "overlaps"),
    ],
)
def test_invalid_spec_fails_before_writing_output(
    spark, tmp_path, change, error, complaint
):
    with pytest.raises(error, match=complaint):
        build_feature_table(spark, build_study_spec(tmp_path) | change)
    assert not (tmp_path / "out").exists()


def test_duplicate_keys_fail_unless_allowed(spark, tmp_path):
    spec = build_study_spec(tmp_path)
    spec["PreTransforms"]["Admitted"] = make_step("datetime", col_to_date="Admitted")
    report = FeatureJob(
        spark, spec | {"TableOptions": {"STAYS.parquet": {"allow_repeats": True}}}
    ).run()
    assert (report.stages["join_STAYS"]["rows"], report.stages["final"]["rows"]) == (
        9,
        7,
    )
    for _ in range(2):
        with pytest.raises(RepeatedKeyError, match="STAYS"):
            build_feature_table(spark, spec)


def test_joins_sources_with_different_key_names_and_same_file_stem(spark, tmp_path):
    export_table(pa.table({"id": ["007", "7"], "v": [1, 2]}), tmp_path / "t.parquet")
    export_table(pa.table({"patient": ["007"], "v": [3]}), tmp_path / "t.csv")
    sources = {
        "t.parquet": ["id", "v"],
        "t.csv": ["patient", "v"],
        "final_cols": ["v", "t_csv__v"],
    }
    spec = sources | {
        "absolute_path": str(tmp_path),
        "preprocessing": str(tmp_path / "out"),
    }
    assert_rows(built(spark, spec), [("007", 1, 3), ("7", 2, None)])


def test_extends_base_table_without_modifying_it(spark, tmp_path):
    base_path = build_feature_table(spark, build_study_spec(tmp_path))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(base_path).iterdir()
    }
    spec = {
        "tabular": base_path,
        "npartitions": 3,
        "absolute_path": str(tmp_path),
        "preprocessing": str(tmp_path / "more"),
        "LAB.parquet": ["ID", "TEST", {"RESULT": [{"X": "other"}]}],
        "final_cols": ["bmi", "other"],
    }
    assert FeatureJob(spark, spec).table().rdd.getNumPartitions() == 3
    assert_rows(
        built(spark, spec),
        [
            ("p1", 27.5, None),
            ("p2", 22.0, None),
            ("p3", 24.0, 140.0),
            ("p5", 21.0, None),
        ],
    )
    with pytest.raises(SpecError, match="overlaps"):
        build_feature_table(spark, spec | {"preprocessing": str(tmp_path / "out")})
    assert {
        file: file.stat().st_mtime_ns for file in Path(base_path).iterdir()
    } == original_mtimes


def test_sources_without_file_extension_are_read_from_catalog(spark, warehouse_study):
    assert_rows(built(spark, warehouse_study), EXPECTED_ROWS)


def test_warehouse_query_selects_cohort(spark, warehouse_study):
    warehouse_config = {
        "table": "PEOPLE",
        "query": "SELECT id FROM people WHERE sex = 'Vrouw'",
    }
    spec = warehouse_study | {"data_source": "CLINIC_DB", "clinic_db": warehouse_config}
    assert_rows(
        built(spark, spec, connection="catalog"), [EXPECTED_ROWS[1], EXPECTED_ROWS[3]]
    )


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({}, "no block"),
        ({"warehouse": {"table": "PEOPLE"}}, "needs a connection"),
        ({"warehouse": {"connection": "catalog"}}, "query or a table"),
        ({"data_source": "local", "TableOptions": {}}, "no file order"),
    ],
)
def test_rejects_incomplete_warehouse_spec(spark, warehouse_study, change, complaint):
    with pytest.raises(SpecError, match=complaint):
        FeatureJob(spark, warehouse_study | {"data_source": "Warehouse"} | change)


def test_cli_runs_commands_and_rejects_invalid_spec(spark, tmp_path, capsys):
    (tmp_path / "spec.json").write_text(json.dumps(build_study_spec(tmp_path)))
    arguments = [str(tmp_path / "spec.json"), "--output", str(tmp_path / "cli")]
    for command, expected in [
        ("check", "sound"),
        ("count", "final: 4 rows"),
        ("preview", "p5"),
        ("run", "Wrote"),
    ]:
        assert not (tmp_path / "cli").exists()
        main([command, *arguments])
        assert expected in capsys.readouterr().out
    (tmp_path / "spec.json").write_text("{}")
    with pytest.raises(SystemExit, match="1"):
        main(["run", *arguments])
