"""Tests for embedding-based patient matching on the sample hospital data and small synthetic datasets."""

from datetime import datetime

import numpy as np
import pytest

from cohortloom.hospital import tables_sql, twins
from cohortloom.hospital.tables import KEY
from cohortloom.operators.neighbours import nearest_neighbours
from tests.helpers import assert_rows, data_folder, run_sql, settings, shuffled_rows
from tests.test_models import compute_roc_auc

EARLY = datetime(2015, 1, 1)
LATE = datetime(2020, 1, 1)
AFTER_INDEX = datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def embeddings(spark):
    return twins.patient_embeddings(spark, data_folder("sf0.01"))


def test_embeddings_are_sensitive_to_each_history_feature(spark, hospital_of):
    baseline = {
        "lab": 1.0,
        "drug": "C09AA01",
        "doses": 1,
        "note": "diabetes type 1",
        "admitted": "2019-01-01",
    }
    variants = {
        "usual": {},
        "copy": {},
        "rarest lab's value": {"lab": 2.0},
        "end of a drug code": {"drug": "C09AA02"},
        "number of doses": {"doses": 9},
        "digit": {"note": "diabetes type 2"},
        "abbreviation": {"note": "diabetes type 1, c.v.a."},
        "admission date": {"admitted": "2015-01-01"},
    }
    histories = {name: baseline | overrides for name, overrides in variants.items()}
    background_labs = [
        (f"p{n}", str(code), float(n * code % 7), 0, EARLY)
        for n in range(30)
        for code in range(n % 3, 900, 3)
    ]
    folder = hospital_of(
        patients=[(name,) for name in [*histories, *(f"p{n}" for n in range(30))]],
        lab_results=background_labs
        + [
            (name, "rare", history["lab"], 0, LATE)
            for name, history in histories.items()
        ],
        medications=[
            (name, history["drug"], None, LATE)
            for name, history in histories.items()
            for _ in range(history["doses"])
        ],
        diagnoses=[
            (name, history["note"], LATE) for name, history in histories.items()
        ],
        admissions=[(name, history["admitted"]) for name, history in histories.items()],
    )
    vectors = {
        name: np.array(vector)
        for name, vector in twins.patient_embeddings(spark, folder).collect()
    }
    distinguishable_variants = {
        name
        for name in histories
        if np.linalg.norm(vectors[name] - vectors["usual"]) > 0.01
    }
    assert distinguishable_variants == set(histories) - {"usual", "copy"}


def test_approximate_nearest_neighbours_have_high_recall(embeddings):
    embeddings_pdf = embeddings.toPandas().sort_values(KEY)
    vectors = np.stack(embeddings_pdf.embedding)
    fifth_neighbour_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    matches_pdf = (
        nearest_neighbours(embeddings, KEY, "embedding", 5, slack=twins.SEARCH_SLACK)
        .toPandas()
        .sort_values(KEY)
    )
    assert (
        matches_pdf.distance.to_numpy().reshape(-1, 5)
        <= fifth_neighbour_distances[:, None] + 1e-9
    ).mean() > 0.97


def test_matches_do_not_depend_on_the_number_of_cores_or_partitions(
    spark, embeddings, monkeypatch
):
    expected = (
        nearest_neighbours(embeddings, KEY, "embedding", 5, slack=twins.SEARCH_SLACK)
        .drop("distance")
        .collect()
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5}
    ):
        assert_rows(
            twins.patient_twins(spark, data_folder("sf0.01")).drop("distance"), expected
        )


def test_neighbours_predict_mortality_label_excluded_from_embeddings(embeddings):
    mortality_query = f"SELECT pseudo_id, (overlijdensdatum IS NOT NULL)::INT AS died FROM {tables_sql.DATED_PATIENTS}"
    labels = (
        run_sql(data_folder("sf0.01"), mortality_query).to_pandas().set_index(KEY).died
    )
    matches_pdf = nearest_neighbours(
        embeddings, KEY, "embedding", 20, slack=twins.SEARCH_SLACK
    ).toPandas()
    neighbour_labels_by_patient = matches_pdf.neighbour_id.map(labels).groupby(
        matches_pdf[KEY]
    )
    assert neighbour_labels_by_patient.size().to_dict() == dict.fromkeys(
        labels.index, 20
    )
    assert (
        compute_roc_auc(neighbour_labels_by_patient.mean()[labels.index], labels) > 0.7
    )


def test_twin_mortality_predicts_deaths_after_index_date(spark):
    outcomes_pdf = twins.twin_mortality(spark, data_folder("sf0.1")).toPandas().dropna()
    assert outcomes_pdf.n_twins.between(15, 20).all()
    assert compute_roc_auc(outcomes_pdf.share_of_twins_died, outcomes_pdf.died) > 0.67


def test_twin_mortality_ignores_post_index_records_and_labels_invalid_death_dates_as_null(
    spark, hospital_of
):
    death_dates = {
        "before": "2020-12-31",
        "within": "2023-12-31",
        "day first": "05-06-2022",
        "beyond": "2024-01-01",
    }
    death_dates |= {"alive": None, "blank": " ", "unreadable": "2022-02-30"}
    patients = [
        (name, 1930 + n * n, "Man", death_date)
        for n, (name, death_date) in enumerate(death_dates.items())
    ]
    pre_index_readings = [
        (name, 1, 20.0 + n % 3, LATE) for n, name in enumerate(death_dates)
    ]
    ineligible_readings = [
        (name, 2, 60.0, measured_at)
        for name in ("within", "blank")
        for measured_at in (AFTER_INDEX, None)
    ]
    baseline_rows, actual_rows = (
        twins.twin_mortality(
            spark, hospital_of(patients=patients, bmi_readings=readings), twins=2
        ).collect()
        for readings in (pre_index_readings, pre_index_readings + ineligible_readings)
    )
    assert sorted(baseline_rows) == sorted(actual_rows)
    expected = {
        "within": 1,
        "day first": 1,
        "beyond": 0,
        "alive": 0,
        "blank": 0,
        "unreadable": None,
    }
    assert {row.pseudo_id: row.died for row in baseline_rows} == expected


def test_twin_mortality_shuffles_fewer_rows_than_match_count(
    spark, hospital_of, no_broadcast
):
    patients = [
        (f"p{n}", 1930 + n % 60, "Man", None if n % 4 else "2022-01-01")
        for n in range(300)
    ]
    folder = hospital_of(
        patients=patients,
        bmi_readings=[(f"p{n}", 1, 20 + n / 30, LATE) for n in range(300)],
    )
    mortality_df = twins.twin_mortality(spark, folder)
    actual_rows = []
    assert shuffled_rows(
        spark, lambda: actual_rows.extend(mortality_df.collect())
    ) < 10 * len(patients)
    matches_pdf = twins.patient_twins(spark, folder, twins=20).toPandas()
    neighbour_labels = matches_pdf.neighbour_id.map(
        {patient_id: death_date is not None for patient_id, *_, death_date in patients}
    )
    expected = {
        patient_id: (20, mortality_rate)
        for patient_id, mortality_rate in neighbour_labels.groupby(matches_pdf[KEY])
        .mean()
        .items()
    }
    assert {
        row.pseudo_id: (row.n_twins, row.share_of_twins_died) for row in actual_rows
    } == expected
