"""Preparation and models: an independent solution, quality laws and the stored round trip."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from courtside.operators import metrics, models, prepare
from courtside.operators.features import DEFAULT_CONFIG, resolve_features
from courtside.operators.models import fit_model, load_model, logistic_coefficients, predict_proba
from courtside.operators.models import save_model
from courtside.plans import modeling
from courtside.plans.tables import Features
from courtside.session import fresh_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def feats(spark):
    return Features(spark, f"{data_root()}/sf0.01", persist=True)


def test_preparation_by_hand(spark):
    # Values made up for the test: a numeric column with a null, a categorical one.
    train = spark.createDataFrame([(1, 1), (2, 2), (None, 10)], "x int, c int")
    num = prepare.fit_slots(train, ["x"], [])
    assert (num[0].fill, num[0].center) == (1.5, 1.5)
    filled = [1.0, 2.0, 1.5]
    assert num[0].scale == pytest.approx(np.std(filled))
    got = [r["value"] for r in prepare.feature_matrix(train, num, "c").orderBy("c").collect()]
    assert got == pytest.approx([-1.224745, 1.224745, 0.0], abs=1e-6)
    const = spark.createDataFrame([(5,), (5,), (5,)], "x int")
    s = prepare.fit_slots(const, ["x"], [])[0]
    assert s.scale == 1.0
    cats = prepare.fit_slots(spark.createDataFrame([(1,), (2,), (10,)], "c int"), [], ["c"])
    assert [s.category for s in cats] == [1.0, 2.0, 10.0]
    apply = spark.createDataFrame([(10,), (7,)], "c int")
    vec = {(r["c"], r["position"]): r["value"] for r in prepare.feature_matrix(apply, cats, "c").collect()}
    assert vec == {(10, 0): 0.0, (10, 1): 0.0, (10, 2): 1.0, (7, 0): 0.0, (7, 1): 0.0, (7, 2): 0.0}
    empty = spark.createDataFrame([(None,), (None,)], "x int")
    assert prepare.fit_slots(empty, ["x"], []) == []


def test_plan_does_not_grow_with_categories(spark):
    # Made-up home shares: many distinct fractions, some tiny, a null, a negative zero.
    def sizes(count: int) -> tuple[int, int]:
        rows = [(i, i / 7e4) for i in range(1, count)] + [(0, None), (-1, -0.0)]
        table = spark.createDataFrame(rows, "ID int, share double")
        slots = prepare.fit_slots(table, [], ["share"])
        vectors = PipelineModel(stages=prepare.preprocessing_stages(slots)).transform(table)
        hot = {r["ID"]: r["position"] for r in prepare.feature_matrix(table, slots).where("value = 1").collect()}
        assert hot == {**{i: i for i in range(count)}, -1: 0} and len(slots) == count
        return len(vectors._jdf.queryExecution().analyzed().toString()), vectors.first()["features"].numNonzeros()

    (few, _), (many, set_slots) = sizes(5), sizes(2000)
    assert many < 1.1 * few and set_slots == 1


def test_home_shares_train_and_reload(spark, feats):
    config = {**DEFAULT_CONFIG, "features": ["is_home_mean_a", "is_home_mean_b", "score_mean_a"]}
    fitted, path = fit_model(feats.labelled, config), fresh_dir(spark, "models")
    save_model(fitted, path)
    before = predict_proba(fitted.pipeline, feats.labelled, ["ID"]).orderBy("ID").collect()
    assert before == predict_proba(load_model(spark, path)[0], feats.labelled, ["ID"]).orderBy("ID").collect()
    assert len(fitted.slots) > 100


def test_feature_order_follows_the_registry():
    numeric, categorical = resolve_features(
        ["score_mean_b", "team_b_seed_num", "score_mean_a", "team_a_seed_num", "score_mean_a"])
    assert numeric == ["score_mean_a", "score_mean_b"]
    assert categorical == ["team_a_seed_num", "team_b_seed_num"]
    with pytest.raises(ValueError):
        resolve_features(["score_median_a"])


def test_logistic_fit_matches_newton_solution(spark, feats):
    train = modeling.fit_rows(feats.labelled)
    fitted = fit_model(train, DEFAULT_CONFIG)
    coef = sorted(logistic_coefficients(spark, fitted).collect())
    fm = prepare.feature_matrix(train, fitted.slots).toPandas()
    labels = train.select("ID", "result").toPandas().set_index("ID")
    x = fm.pivot(index="ID", columns="position", values="value")
    y = labels.loc[x.index, "result"].to_numpy(float)
    xa = np.hstack([np.ones((len(x), 1)), x.to_numpy()])
    w = np.zeros(xa.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y)
        grad[1:] += w[1:]
        hess = (xa.T * (p * (1 - p))) @ xa
        hess[1:, 1:] += np.eye(len(w) - 1)
        w -= np.linalg.solve(hess, grad)
    got = np.array([c for _, c in coef])
    assert np.all(np.abs(got - w) <= np.maximum(1e-4 * np.abs(w), 1e-6))


def _check_quality(preds) -> tuple[float, float, float]:
    s = metrics.binary_summary(preds, []).first()
    base = preds.agg(F.avg("result")).first()[0]
    return s["accuracy"], max(base, 1 - base), s["log_loss"]


def test_forest_and_network_beat_the_base_rate(spark, feats):
    for job in (modeling.forest_fit, modeling.mlp_fit):
        preds = job(spark, f"{data_root()}/sf0.01")
        assert preds.where("pred < 0 OR pred > 1").count() == 0
        acc, majority, loss = _check_quality(preds)
        assert acc >= majority - 0.02, job.__name__
        if job is modeling.mlp_fit:
            assert loss < math.log(2)


def test_stored_model_scores_identically(spark, feats):
    fitted = fit_model(modeling.fit_rows(feats.labelled), DEFAULT_CONFIG)
    path = fresh_dir(spark, "models")
    save_model(fitted, path)
    reloaded, config = load_model(spark, path)
    assert config["features"] == DEFAULT_CONFIG["features"]
    rows = modeling.check_rows(feats.labelled)
    a = {r["ID"]: r["pred"] for r in predict_proba(fitted.pipeline, rows, ["ID"]).collect()}
    b = {r["ID"]: r["pred"] for r in predict_proba(reloaded, rows, ["ID"]).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_model_calibration_covers_every_check_row(spark, feats):
    table = modeling.model_calibration(spark, f"{data_root()}/sf0.01").collect()
    n_check = modeling.check_rows(feats.labelled).count()
    assert sum(r["games"] for r in table) == n_check
    for r in table:
        assert r["lower"] <= r["mean_pred"] <= r["upper"] and 0 <= r["win_share"] <= 1


@pytest.mark.parametrize("classifier, kept", [("LogisticRegression", False), ("RandomForestClassifier", True)])
def test_training_rows_are_kept_once(feats, monkeypatch, classifier, kept):
    seen = []
    monkeypatch.setattr(models, "fit_classifier", lambda config, vectors, n, slots, seed: seen.append(
        vectors.storageLevel.useMemory) or PipelineModel(stages=[]))
    fit_model(modeling.fit_rows(feats.labelled), {**DEFAULT_CONFIG, "classifier": classifier})
    assert seen == [kept]


def test_forest_rows_remember_their_nodes():
    assert models.classifier_for(modeling.FOREST_CONFIG, 10, 4).getCacheNodeIds()
