from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cohortloom import SpecError, apply_transforms
from cohortloom.plans.transforms import BUILT_IN_TRANSFORMS
from tests.helpers import assert_rows, physical_plan
from tests.six_patients import make_step


def doubled(df, *, out_col, of):
    return df.withColumn(out_col, col(of) * 2)


@pytest.fixture(scope="module")
def doses(frame):
    return frame(
        "id string, code string, n int",
        [("a", "C09AA01", 2), ("a", "A10", 1), ("NA", "NA", None)],
    )


def test_custom_transform_runs_in_order_and_is_not_registered_globally(doses):
    steps = {
        "twice": make_step("doubled", of="n"),
        "extra": make_step("diff", start="n", end="twice", out_col="ignored"),
    }
    result = apply_transforms(doses, steps, custom={"doubled": doubled})
    assert_rows(result.select("twice", "extra"), [(4, 2), (2, 1), (None, None)])
    assert steps["twice"] == make_step("doubled", of="n")
    assert "doubled" not in BUILT_IN_TRANSFORMS
    with pytest.raises(SpecError, match="Unknown transform 'doubled'.*fillna"):
        apply_transforms(doses, steps)


def test_built_in_transforms_cannot_be_overridden(doses):
    with pytest.raises(SpecError, match="built-in"):
        apply_transforms(doses, {}, custom={"diff": doubled})


def test_chained_flags_share_one_aggregation(doses):
    chain = make_step(
        "chain",
        funcs=["ace", "beta"],
        kwargs={"ace": {"meds": "code"}, "beta": {"meds": "code"}},
    )
    flags_df = apply_transforms(doses, {"flags": chain}, key="id")
    assert "Join" not in physical_plan(flags_df)
    assert flags_df.columns == ["id", "ace", "beta"]
    assert_rows(flags_df, [("a", 1, 0), ("NA", 0, 0)])


def test_chain_branches_are_isolated(doses):
    branches = {
        "first": [
            make_step("dropna"),
            make_step("map", out_col="code", map={"A10": "insulin"}),
            make_step("keepfirst", sort_col="n"),
        ],
        "diabetic": [make_step("codeflag", meds="code", codes=["A10"])],
    }
    result = apply_transforms(
        doses, {"both": make_step("chain", funcs=branches)}, key="id"
    )
    assert_rows(result, [("a", "insulin", 1, 1), ("NA", None, None, 0)])


def test_replace_skips_key_column_and_composes_with_rename_and_select(doses):
    steps = {
        "label": make_step("replace", sentinel="NA", label="missing"),
        "names": make_step("rename", names={"code": "drug"}),
        "keep": make_step("select", columns=["drug", "id"]),
    }
    assert ("missing", "NA") in apply_transforms(doses, steps, key="id").collect()


def test_datetime_parsing_defaults_to_unambiguous_formats(frame):
    expected_timestamps = {
        "2020-01-05T10:30:15.25": datetime(2020, 1, 5, 10, 30, 15, 250_000),
        "2020-1-5 9:30": datetime(2020, 1, 5, 9, 30),
        "2020/01/05": datetime(2020, 1, 5),
        "20200105": datetime(2020, 1, 5),
        "03/04/2020": None,
        "2020-02-30": None,
    }
    df = frame("raw string, at string", [(text, text) for text in expected_timestamps])
    assert_rows(
        apply_transforms(df, {"at": make_step("datetime", col_to_date="at")}),
        expected_timestamps.items(),
    )
    day_first_df = apply_transforms(
        df, {"at": make_step("datetime", col_to_date="at", formats=["dd/MM/yyyy"])}
    )
    assert_rows(day_first_df.dropna(), [("03/04/2020", datetime(2020, 4, 3))])


def test_aggregation_requires_key_column(doses):
    with pytest.raises(SpecError, match="key column"):
        apply_transforms(doses, {"first": make_step("keepfirst", sort_col="n")})
