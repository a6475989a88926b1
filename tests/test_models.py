"""Validate models against brute-force results on small synthetic data and by held-out accuracy on hospital data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortloom.errors import ConvergenceError
from cohortloom.hospital import builds_sql, studies, twins
from cohortloom.hospital.tables import KEY
from cohortloom.models import crossfit, embedding, propensity, sparse, survival
from cohortloom.models.clusters import cluster
from cohortloom.models.newton import minimise
from cohortloom.operators.neighbours import nearest_neighbours
from tests.helpers import assert_rows, data_folder, run_sql, shuffled_rows

MODELS = [
    studies.hazard_ratios,
    studies.ace_propensity_weights,
    studies.mortality_risk,
    studies.imputed_creatinine,
    studies.patient_clusters,
    studies.similar_patients,
    twins.patient_twins,
]


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def cohort(folder):
    return run_sql(folder, builds_sql.COHORT_WITH_DATES).to_pandas().set_index(KEY)


def filter_plausible_rows(cohort, columns):
    return cohort[
        np.logical_and.reduce(
            [cohort[name].between(*studies.PLAUSIBLE_RANGES[name]) for name in columns]
        )
    ]


def align_by_patient(df, expected):
    result = df.toPandas().set_index(KEY)
    assert sorted(result.index) == sorted(expected.index)
    return result.loc[expected.index]


def compute_roc_auc(scores, outcomes):
    n_positives = outcomes.sum()
    return (scores.rank()[outcomes == 1].mean() - (n_positives + 1) / 2) / (
        len(outcomes) - n_positives
    )


def test_newton_recovers_from_overshoot_and_raises_on_non_convergence():
    def objective(x):
        loss = np.sqrt(1 + x @ x)
        return loss, x / loss, np.eye(1) / loss**3

    assert minimise(objective, np.array([5.0])) == pytest.approx(0, abs=1e-9)
    with pytest.raises(ConvergenceError):
        minimise(objective, np.array([5.0]), max_passes=2)


def test_kaplan_meier_matches_manual_calculation(frame):
    follow_up_df = frame(
        "g int, day int, event boolean",
        [(0, 1, True), (0, 1, False), (0, 2, False), (0, 3, True)],
    )
    assert_rows(
        survival.kaplan_meier(follow_up_df, "g"),
        [(0, 1, 4, 1, 0.75), (0, 3, 1, 1, 0.0)],
    )


def test_cox_gradient_is_zero_at_fitted_coefficients(spark, folder, cohort):
    eligible = filter_plausible_rows(
        cohort.dropna(subset="geslacht"), studies.VITALS
    ).fillna({"ace": 0, "beta": 0})
    days = (
        eligible.overlijdensdatum.fillna(pd.Timestamp("2025-01-01"))
        - eligible.opnamedatum
    ).dt.days
    eligible, days = eligible[days >= 0], days[days >= 0].to_numpy()
    fitted = studies.hazard_ratios(spark, folder).toPandas()
    x = eligible[fitted.term].to_numpy(float)
    coefficients = np.log(fitted.hazard_ratio.to_numpy())
    events = np.flatnonzero(eligible.time.notna())
    hazards = np.exp(x @ coefficients)
    gradient = (
        sum(
            x[event] - np.average(x, 0, hazards * (days >= days[event]))
            for event in events
        )
        - coefficients
    )
    assert len(fitted) == 8
    assert np.abs(gradient).max() < 1e-6
    assert set(zip(fitted.n_patients, fitted.n_events)) == {
        (len(eligible), len(events))
    }


def test_propensity_weights_balance_covariates(spark, folder, cohort):
    sample = filter_plausible_rows(
        cohort.dropna(subset=["ace", "geslacht"]), studies.VITALS
    )
    fitted = align_by_patient(studies.ace_propensity_weights(spark, folder), sample)
    np.testing.assert_allclose(
        1 / fitted.weight,
        np.where(sample.ace == 1, fitted.propensity, 1 - fitted.propensity),
    )
    x = sample[list(studies.RISK_FACTORS)].to_numpy(float)
    smd = (
        np.average(x, 0, fitted.weight * sample.ace)
        - np.average(x, 0, fitted.weight * (1 - sample.ace))
    ) / x.std(0)
    balance = studies.ace_covariate_balance(spark, folder).toPandas()
    np.testing.assert_allclose(balance.weighted_difference, smd, atol=1e-9)
    assert np.abs(smd).max() < 0.01 < balance.raw_difference.abs().max()


@pytest.mark.parametrize("treated", [[0, 0, 1, 1], [1, 1, 1, 1]])
def test_propensity_scores_stay_in_open_unit_interval_without_overlap(frame, treated):
    df = frame(
        "x double, constant int, t int",
        [(float(x), 1, t) for x, t in enumerate(treated)],
    )
    assert all(
        0 < row.propensity < 1
        for row in propensity.propensity_weights(df, "t", ["x", "constant"]).collect()
    )


def test_mortality_risk_is_calibrated_and_outperforms_age_baseline(
    spark, folder, cohort
):
    eligible = filter_plausible_rows(cohort.dropna(subset="geslacht"), studies.VITALS)
    eligible = eligible[~(eligible.time < 0) & (eligible.opnamedatum < "2022-01-01")]
    scored = align_by_patient(studies.mortality_risk(spark, folder), eligible)
    assert (scored.died == (eligible.time <= 1095 * 86_400)).all()
    assert scored.risk.mean() == pytest.approx(scored.died.mean(), abs=0.01)
    assert compute_roc_auc(scored.risk, scored.died) > compute_roc_auc(
        eligible.ageatopname, scored.died
    )


def test_imputed_creatinine_outperforms_median_baseline(spark, folder, cohort):
    imputed = align_by_patient(studies.imputed_creatinine(spark, folder), cohort)
    assert imputed.filled.equals(imputed.observed.fillna(imputed.predicted))
    known = imputed.dropna()
    assert (known.predicted - known.observed).abs().median() < (
        known.observed - known.observed.median()
    ).abs().median()


def test_cross_fitting_prevents_label_leakage(frame):
    def fit_predict(first_label):
        df = frame(
            "id int, x double, y int",
            [(0, 0.5, first_label), *[(n, n / 60, n % 3 // 2) for n in range(1, 60)]],
        )
        risk_df = crossfit.cross_fitted_risk(df, "id", "y", [col("x")])
        imputed_df = crossfit.impute_positive(
            risk_df.withColumn("y", col("y") + 1), "id", "y", [col("x")], (1, 2)
        )
        return np.array(imputed_df.orderBy("id").select("risk", "predicted").collect())

    prediction_diffs = np.abs(fit_predict(0) - fit_predict(1))
    assert (prediction_diffs[0] < 1e-9).all()
    assert (prediction_diffs.max(axis=0) > 1e-3).all()


@pytest.mark.parametrize(
    "outcomes, risk", [([0] * 30, 0.0), ([1] * 30, 1.0), ([1], 0.5)]
)
def test_risk_handles_single_class_or_empty_training_set(frame, outcomes, risk):
    scored_df = crossfit.cross_fitted_risk(
        frame("id int, y int", enumerate(outcomes)), "id", "y", [col("id")]
    )
    assert_rows(scored_df.select("risk").distinct(), [(risk,)])


def test_clustering_converges_with_low_inertia(spark, folder, cohort):
    vitals = filter_plausible_rows(cohort, studies.VITALS)[list(studies.VITALS)]
    labels = align_by_patient(
        studies.patient_clusters(spark, folder), vitals
    ).cluster.to_numpy()
    points = ((vitals - vitals.mean()) / vitals.std(ddof=0)).to_numpy()
    squared_distances = np.array(
        [((points - points[labels == n].mean(0)) ** 2).sum(1) for n in range(5)]
    )
    assert (squared_distances.argmin(0) == labels).mean() >= 0.99
    assert (
        squared_distances[labels, np.arange(len(points))].sum()
        < 0.45 * (points**2).sum()
    )


def test_fewer_distinct_points_than_clusters(frame):
    df = frame(
        "id int, x double, y double, same double",
        [(1, 5.0, 1.0, 9.0), (2, 5.0, 1.0, 9.0), (3, 7.0, 2.0, 9.0)],
    )
    for features in (["x", "y"], ["same"]):
        labels = dict(cluster(df, "id", features, k=5).collect())
        assert labels[1] == labels[2]
        assert (labels[1] == labels[3]) == (features == ["same"])


def test_similar_patients_match_brute_force_neighbours(spark, folder, cohort):
    features = filter_plausible_rows(cohort, studies.PLAUSIBLE_RANGES)[
        list(studies.PLAUSIBLE_RANGES)
    ].sort_index()
    points = (features / features.std(ddof=0)).to_numpy()
    exact_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[
        :, 1:6
    ]
    neighbours = (
        studies.similar_patients(spark, folder).toPandas().sort_values([KEY, "rank"])
    )
    np.testing.assert_allclose(neighbours.distance, exact_distances.ravel(), rtol=1e-9)


def test_embedding_recovers_synthetic_clusters(frame):
    rng = np.random.default_rng(9)
    patient_ids = range(300)
    words = [
        (n, f"own{n % 3}_{word}")
        for n in patient_ids
        for word in rng.integers(6, size=4)
    ]
    words += [
        (n, f"noise{word}") for n in patient_ids for word in rng.integers(500, size=3)
    ] + [(0, "flood")] * 5000
    values = [
        (n, "test", 10.0 * (n % 3) + rng.normal())
        for n in patient_ids
        for _ in range(3)
    ]
    values += [
        (1, "test", 99999.0),
        (2, "test", np.inf),
        (3, None, 1.0),
        (999, "test", 1.0),
    ]
    blocks = [
        embedding.occurrences(frame("id int, word string", words), "id", col("word")),
        embedding.measurements(
            frame("id int, code string, v double", values), "id", "v", "code"
        ),
    ]
    patients_df = frame("id int", [(n,) for n in [*patient_ids, -1]])
    embeddings_df = embedding.learn_embedding(patients_df, "id", blocks, dimensions=5)
    neighbours = nearest_neighbours(embeddings_df, "id", "embedding", 3).toPandas()
    assert set(neighbours.id) == {*patient_ids, -1}
    assert (neighbours.id % 3 == neighbours.neighbour_id % 3).mean() > 0.98


def test_embedding_shuffles_input_rows_only_once(spark, frame, no_broadcast):
    words = [
        (n, f"word{(n * n + word) % 200}") for n in range(1000) for word in range(100)
    ]
    blocks = [
        embedding.occurrences(frame("id int, word string", words), "id", col("word"))
    ]
    patients_df = frame("id int", [(n,) for n in range(1000)])
    assert shuffled_rows(
        spark, lambda: embedding.learn_embedding(patients_df, "id", blocks)
    ) < 1.2 * len(words)


def test_embedding_is_unchanged_when_features_exceed_broadcast_limit(
    frame, no_broadcast, monkeypatch
):
    rng = np.random.default_rng(10)
    values = [
        (n, f"test{code}", rng.normal(n % 3))
        for n in range(200)
        for code in rng.zipf(2, size=8)
    ]
    blocks = [
        embedding.measurements(
            frame("id int, code string, v double", values), "id", "v", "code"
        )
    ]
    patients_df = frame("id int", [(n,) for n in range(201)])

    def compute_embeddings():
        embeddings_pdf = embedding.learn_embedding(
            patients_df, "id", blocks, dimensions=5
        ).toPandas()
        return np.stack(embeddings_pdf.sort_values("id").embedding)

    baseline = compute_embeddings()
    for module in (embedding, sparse):
        monkeypatch.setattr(module, "MAX_BROADCAST_FEATURES", 10)
    monkeypatch.setattr(embedding, "FACTS_AT_ONCE", 7)
    monkeypatch.setattr(sparse, "LEVELS_AT_ONCE", 3)
    np.testing.assert_allclose(compute_embeddings(), baseline, atol=2e-6)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_hospital, empty_hospital, model
):
    result_df = model(spark, awkward_hospital)
    numeric_pdf = result_df.drop("observed").toPandas().select_dtypes("number")
    assert len(numeric_pdf) and np.isfinite(numeric_pdf).all(axis=None)
    assert (
        model(spark, empty_hospital).toArrow().schema.types
        == result_df.toArrow().schema.types
    )
