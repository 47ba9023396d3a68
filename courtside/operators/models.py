"""Classifiers, fitted as one MLlib pipeline with the preparation stages.

Three families are supported, named as in a configuration:

* ``LogisticRegression`` - L2-regularised with an unpenalised intercept.  The
  configured ``C`` weighs the summed log loss against ``|w|^2 / 2``; MLlib
  averages the loss instead, so it gets ``regParam = 1 / (C * n)`` with
  ``n`` the row count of that fit, and no internal standardisation.
* ``RandomForestClassifier`` - bootstrap samples, Gini splits, a square-root
  feature subset per split, depth capped only by MLlib's maximum of 30.
* ``MLPClassifier`` - a feed-forward network with the configured hidden
  layers and a two-class softmax output.  MLlib offers the quasi-Newton
  solver ('lbfgs') and full-batch gradient descent, which stands in for a
  request for 'sgd'; 'adam' is the solver of ``operators.adam``.  MLlib's
  hidden layers are sigmoid and unpenalised, so the log loss on held-out
  rows decides when training ends.

A fitted model is a ``PipelineModel`` (SQL preparation, vector assembly,
classifier) stored with its configuration as a one-row JSON table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import adam
from courtside.operators.features import CLASSIFIERS, TARGET, resolve_features
from courtside.operators.metrics import log_loss_term
from courtside.operators.prepare import FEATURES_COL, Slot, fit_slots, preprocessing_stages

MODEL_SEED = 20220317
LABEL_COL = "label"
# MLlib's deepest supported tree.
MAX_TREE_DEPTH = 30
MLP_SOLVERS = {"lbfgs": "l-bfgs", "adam": "gd", "sgd": "gd"}
# A network trains in rounds of this many iterations (Adam: of passes over the
# rows), each going on from the weights of the one before.  One row in HELD_OUT_SHARE takes no part and
# measures each round; training ends after PATIENCE rounds without a gain.
MLP_ROUND = {"l-bfgs": 10, "gd": 50}
MLP_GD_STEP = 0.5
HELD_OUT_SHARE = 5
PATIENCE = 3
SMALLEST_GAIN = 1e-4


@dataclass
class FittedModel:
    pipeline: PipelineModel
    slots: list[Slot]
    config: dict
    n_train: int


def classifier_for(config: dict, n_rows: int, n_slots: int, seed: int = MODEL_SEED):
    """The MLlib estimator a configuration names, with its parameters translated."""
    name = config.get("classifier")
    params = config.get("parameters") or {}
    if name not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {name!r}; expected one of {CLASSIFIERS}")
    if name == "LogisticRegression":
        c = float(params.get("C") or 1.0)
        return LogisticRegression(
            featuresCol=FEATURES_COL, labelCol=LABEL_COL, family="binomial",
            regParam=1.0 / (c * n_rows), elasticNetParam=0.0, standardization=False,
            fitIntercept=True, maxIter=1000, tol=1e-12,
        )
    if name == "RandomForestClassifier":
        return RandomForestClassifier(
            featuresCol=FEATURES_COL, labelCol=LABEL_COL,
            numTrees=int(params.get("n_estimators") or 100), impurity="gini",
            featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
            maxDepth=int(params.get("max_depth") or MAX_TREE_DEPTH), seed=seed,
            cacheNodeIds=True,  # rows remember their nodes, so no pass walks the deep trees again
        )
    hidden = [int(h) for h in (params.get("hidden_layer_sizes") or [100])]
    solver = params.get("solver") or "lbfgs"
    if solver not in MLP_SOLVERS:
        raise ValueError(f"unknown solver {solver!r}; expected one of {sorted(MLP_SOLVERS)}")
    spark_solver = MLP_SOLVERS[solver]
    return MultilayerPerceptronClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL_COL, layers=[n_slots, *hidden, 2],
        solver=spark_solver, maxIter=MLP_ROUND[spark_solver], seed=seed,
        stepSize=MLP_GD_STEP, tol=1e-6,
    )


def fit_classifier(config: dict, vectors: DataFrame, n_rows: int, n_slots: int,
                   seed: int = MODEL_SEED):
    """Fit the configured classifier on prepared ``vectors``; a network by its held-out loss."""
    estimator = classifier_for(config, n_rows, n_slots, seed)
    if isinstance(estimator, MultilayerPerceptronClassifier):
        solver = (config.get("parameters") or {}).get("solver")
        return _fit_network(estimator, vectors, seed, n_rows if solver == "adam" else None)
    return estimator.fit(vectors)


def _fit_network(estimator: MultilayerPerceptronClassifier, vectors: DataFrame, seed: int,
                 adam_rows: int | None = None):
    """Train in rounds and return the round with the lowest log loss on the held-out rows.

    A row is held out by a seeded hash of its values, so the choice does not
    depend on partitions and equal rows stay on one side.  Without any
    held-out or any remaining row, all rows serve both purposes.  With
    ``adam_rows``, about the number of rows, Adam makes the rounds.
    """
    held_out = F.pmod(F.xxhash64(vector_to_array(FEATURES_COL), F.lit(seed)),
                      F.lit(HELD_OUT_SHARE)) == 0
    fit_part, check_part = vectors.where(~held_out), vectors.where(held_out)
    if fit_part.isEmpty() or check_part.isEmpty():
        fit_part = check_part = vectors
    rounds = _adam_rounds if adam_rows else _solver_rounds
    best, best_loss, since = None, float("inf"), 0
    with closing(rounds(estimator, fit_part, seed, adam_rows)) as models:
        while since < PATIENCE:
            model = next(models)
            p = vector_to_array("probability").getItem(1)
            loss = model.transform(check_part).agg(F.avg(log_loss_term(LABEL_COL, p))).first()[0]
            since = 0 if loss < best_loss - SMALLEST_GAIN else since + 1
            if best is None or loss < best_loss:
                best, best_loss = model, loss
    return best


def _solver_rounds(estimator: MultilayerPerceptronClassifier, rows: DataFrame, *_) -> Iterator:
    """The model after each round of the estimator's own solver."""
    while True:
        model = estimator.fit(rows)
        yield model
        estimator = estimator.copy().setInitialWeights(model.weights)


def _adam_rounds(estimator: MultilayerPerceptronClassifier, rows: DataFrame, seed: int, n_rows: int) -> Iterator:
    """The model after each round of Adam."""
    layers = estimator.getLayers()
    weights = adam.start_weights(layers, seed)
    dealt = adam.task_rows(rows, FEATURES_COL, LABEL_COL, n_rows, seed).persist()
    one_row = rows.limit(1)  # an estimator without iterations turns weights into a model, whatever the rows
    try:
        while True:
            weights = adam.adam_round(dealt, layers, weights)
            yield estimator.copy().setMaxIter(0).setInitialWeights(Vectors.dense(weights)).fit(one_row)
    finally:
        dealt.unpersist()


def fit_model(train: DataFrame, config: dict, seed: int = MODEL_SEED) -> FittedModel:
    """Fit the preparation on ``train`` only, then the configured classifier on its vectors."""
    target = config.get("target") or TARGET
    numeric, categorical = resolve_features(list(config["features"]))
    slots = fit_slots(train, numeric, categorical)
    if not slots:
        raise ValueError("no usable feature in the configuration")
    prep = PipelineModel(stages=preprocessing_stages(slots))
    vectors = prep.transform(train).select(
        FEATURES_COL, F.col(target).cast("double").alias(LABEL_COL))
    if config.get("classifier") != "LogisticRegression":  # which keeps the rows itself; a second copy would fill disks
        vectors.persist()
    try:
        n = vectors.count()
        model = fit_classifier(config, vectors, n, len(slots), seed)
    finally:
        vectors.unpersist()
    return FittedModel(PipelineModel(stages=[*prep.stages, model]), slots, config, n)


def predict_proba(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``pred``, the class-1 probability (``P(team_a wins)``), unclipped."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability").getItem(1).alias("pred"))


def logistic_coefficients(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """One row per slot with its coefficient, and position -1 for the intercept."""
    lr = fitted.pipeline.stages[-1]
    if not isinstance(lr, LogisticRegressionModel):
        raise TypeError("not a logistic regression model")
    rows = [(-1, float(lr.intercept))] + [
        (s.position, float(w)) for s, w in zip(fitted.slots, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "position int, coefficient double")


def save_model(fitted: FittedModel, path: str) -> None:
    """Store the pipeline and its configuration under a new ``path``."""
    spark = SparkSession.active()  # also inside a worker thread
    fitted.pipeline.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(fitted.config),)], "config string") \
        .coalesce(1).write.json(f"{path}/config")


def load_config(spark: SparkSession, path: str) -> dict:
    """The stored configuration; only ``features`` is required for scoring."""
    cfg = json.loads(spark.read.json(f"{path}/config").first()["config"])
    if not cfg.get("features"):
        raise ValueError(f"stored configuration at {path} names no features")
    return cfg


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Reload a stored pipeline and its configuration."""
    return PipelineModel.load(f"{path}/model"), load_config(spark, path)
