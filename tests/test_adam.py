"""The Adam solver of networks: its slope, what it learns in few rounds, and reruns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from courtside.operators import adam, metrics, models


def test_slope_matches_differences():
    layers, random = [3, 4, 2, 2], np.random.default_rng(1)
    x, y, w = random.normal(size=(7, 3)), np.array([0, 1, 1, 0, 1, 0, 0]), adam.start_weights(layers, 5)

    def loss(weights: np.ndarray) -> float:
        at, value = 0, x
        for n_in, n_out in zip(layers, layers[1:]):
            end = at + n_in * n_out
            z = value @ weights[at:end].reshape(n_in, n_out) + weights[end:end + n_out]
            value, at = 1 / (1 + np.exp(-z)), end + n_out
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(y)), y]))

    steps = np.eye(len(w)) * 1e-6
    expected = [(loss(w + s) - loss(w - s)) / 2e-6 for s in steps]
    assert adam.gradient(w, layers, x, y) == pytest.approx(expected, abs=1e-7)


def test_adam_learns_a_bent_border_in_few_rounds(spark, monkeypatch):
    # Made-up points: the class is whether both coordinates have the same sign, which no straight border tells.
    monkeypatch.setattr(adam, "TASK_ROWS", 1000)  # two tasks
    monkeypatch.setattr(adam, "PASSES", 100)  # the points are few
    monkeypatch.setattr(models, "SMALLEST_GAIN", 0.05)  # the test needs no polish
    points = np.random.default_rng(3).uniform(-2, 2, (2000, 2))
    rows = [([float(a), float(b)], float(a * b > 0)) for a, b in points]
    vectors = spark.createDataFrame(rows, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").persist()
    config = {"classifier": "MLPClassifier", "parameters": {"hidden_layer_sizes": [8], "solver": "adam"}}
    spark.sparkContext.setJobGroup("adam", "one fit")
    fitted = models.fit_classifier(config, vectors, len(rows), 2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A job for each step would make 50 in a round, and no fit has fewer than four rounds.
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("adam")) < 150
    p = models.vector_to_array("probability").getItem(1)
    assert fitted.transform(vectors).agg(F.avg(metrics.log_loss_term("label", p))).first()[0] < 0.3

    start = adam.start_weights([2, 8, 2], 7)
    first, again = (adam.adam_round(adam.task_rows(v, "features", "label", len(rows), 7), [2, 8, 2], start)
                    for v in (vectors, vectors.repartition(3)))
    vectors.unpersist()
    assert np.array_equal(first, again)
