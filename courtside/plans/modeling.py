"""Model jobs: preparation reports, fits, held-back evaluation and stored models.

Season-based rows give fixed, reproducible training and check sets: fit
rows are the labelled games up to ``FIT_LAST_SEASON`` and check rows the
seasons in ``CHECK_SEASONS``.  The labelled table is checkpointed first,
because fitting reads it several times (layout statistics, categories,
every optimizer pass).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtside.operators import metrics, prepare
from courtside.operators.features import (
    BLOCKING_RULES,
    DEFAULT_CONFIG,
    experiment_features as resolve_experiment_features,
    experiment_problems,
    resolve_features,
)
from courtside.operators.models import (
    FittedModel,
    fit_model,
    load_model,
    logistic_coefficients,
    predict_proba,
    save_model,
)
from courtside.operators.reports import calibration_table
from courtside.plans.sql import labelled_ctes, requested_ctes, with_ctes
from courtside.plans.tables import Features
from courtside.session import fresh_dir, work_dir
from courtside.sources.storage import new_version
from courtside.sources.tables import Inputs

FIT_LAST_SEASON = 2015
CHECK_SEASONS = (2016, 2020)

FOREST_CONFIG = {**DEFAULT_CONFIG, "classifier": "RandomForestClassifier",
                 "parameters": {"n_estimators": 100}}
NETWORK_CONFIG = {**DEFAULT_CONFIG, "classifier": "MLPClassifier",
                  "parameters": {"hidden_layer_sizes": [16, 16], "solver": "lbfgs"}}


def fit_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("Season") <= FIT_LAST_SEASON)


def check_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("Season").between(*CHECK_SEASONS))


def _default_slots(feats: Features) -> list[prepare.Slot]:
    numeric, categorical = resolve_features(DEFAULT_CONFIG["features"])
    return prepare.fit_slots(fit_rows(feats.labelled), numeric, categorical)


def preprocessing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default configuration's slot layout learned from the fit rows."""
    return prepare.slots_frame(spark, _default_slots(Features(spark, data_dir, persist=True)))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fit row's model input, one value per slot."""
    feats = Features(spark, data_dir, persist=True)
    return prepare.feature_matrix(fit_rows(feats.labelled), _default_slots(feats))


def requested_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested pairing's model input under the slots fitted on the fit rows."""
    feats = Features(spark, data_dir, persist=True)
    return prepare.feature_matrix(feats.requested, _default_slots(feats))


def _fit(feats: Features, config: dict) -> FittedModel:
    return fit_model(fit_rows(feats.labelled), config)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the default logistic model, intercept at position -1."""
    return logistic_coefficients(spark, _fit(Features(spark, data_dir, persist=True),
                                             DEFAULT_CONFIG))


def _check_predictions(feats: Features, fitted: FittedModel, keep: list[str]) -> DataFrame:
    return predict_proba(fitted.pipeline, check_rows(feats.labelled), keep)


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-back seasons scored by the default logistic model, with the 0/1 call."""
    feats = Features(spark, data_dir, persist=True)
    preds = _check_predictions(feats, _fit(feats, DEFAULT_CONFIG), ["ID", "Season", "result"])
    return preds.withColumn("prediction", metrics.threshold_label("pred"))


def model_metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-back season: accuracy, log loss and confusion counts of the default model."""
    s = metrics.binary_summary(validation_predictions(spark, data_dir), ["Season"])
    return s.select("Season", "n", "accuracy", "log_loss", "tp", "fp", "fn", "tn")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree random forest on the default features, scored on the check rows."""
    feats = Features(spark, data_dir, persist=True)
    return _check_predictions(feats, _fit(feats, FOREST_CONFIG), ["ID", "result"])


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-16 network on the default features, scored on the check rows."""
    feats = Features(spark, data_dir, persist=True)
    return _check_predictions(feats, _fit(feats, NETWORK_CONFIG), ["ID", "result"])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the default model with its configuration, reload both, and score again."""
    feats = Features(spark, data_dir, persist=True)
    fitted = _fit(feats, DEFAULT_CONFIG)
    path = fresh_dir(spark, "models")
    save_model(fitted, path)
    before = _check_predictions(feats, fitted, ["ID"]).withColumnRenamed("pred", "pred_before")
    reloaded, config = load_model(spark, path)
    after = predict_proba(reloaded, check_rows(feats.labelled).select("ID", *config["features"]),
                          ["ID"]).withColumnRenamed("pred", "pred_after")
    return before.join(after, "ID")


def experiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored configuration's ordered numeric and categorical model inputs."""
    return resolve_experiment_features(Inputs(spark, data_dir).experiments)


def validate_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each stored configuration, before any training."""
    return experiment_problems(Inputs(spark, data_dir).experiments)


def config_of(row: Row) -> dict:
    """The training configuration that a row of the ``experiments`` table stores."""
    params = row["parameters"].asDict() if row["parameters"] is not None else {}
    return {"features": list(row["features"]), "target": row["target"],
            "classifier": row["classifier"],
            "parameters": {k: v for k, v in params.items() if v is not None}}


def experiment_runs(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Fit and score every stored configuration on the fixed season-based rows.

    Configurations are metadata (a handful of rows), so they are read on the
    driver; each fit and each evaluation is a distributed job.
    """
    inputs = Inputs(spark, data_dir)
    exps = inputs.experiments
    blocked = {r["experiment_id"] for r in experiment_problems(exps)
               .where(F.col("rule").isin(*BLOCKING_RULES)).select("experiment_id").collect()}
    n_feats = {r["experiment_id"]: r["n"] for r in resolve_experiment_features(exps)
               .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    feats = Features(spark, data_dir, persist=True)
    feats.labelled.count()

    def run(row) -> tuple:
        eid = row["experiment_id"]
        n_f = int(n_feats.get(eid, 0))
        if eid in blocked:
            return (eid, "invalid", n_f, None, None, None)
        fitted = _fit(feats, config_of(row))
        preds = _check_predictions(feats, fitted, ["result"])
        s = metrics.binary_summary(preds, []).first()
        return (eid, "ok", n_f, s["n"], s["accuracy"], s["log_loss"])

    # Independent fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(run, exps.orderBy("experiment_id").collect()))
    return spark.createDataFrame(out, "experiment_id bigint, status string, n_features int, "
                                      "n_check bigint, accuracy double, log_loss double")


def evaluate_split(train_preds: DataFrame, validation_preds: DataFrame) -> DataFrame:
    """One row: set sizes, accuracies, validation log loss, counts and class-1 scores."""
    rows = train_preds.select("result", "pred", F.lit(True).alias("_train")).unionByName(
        validation_preds.select("result", "pred", F.lit(False).alias("_train")))
    t, v = F.col("_train"), ~F.col("_train")
    correct = (metrics.decision_label("pred") == F.col("result")).cast("double")
    thr = F.col("pred") >= F.lit(metrics.THRESHOLD)
    y = F.col("result")
    s = rows.agg(
        F.count_if(t).alias("n_train"), F.count_if(v).alias("n_validation"),
        F.avg(F.when(t, correct)).alias("train_accuracy"),
        F.avg(F.when(v, correct)).alias("validation_accuracy"),
        F.avg(F.when(v, metrics.log_loss_term("result", "pred"))).alias("validation_log_loss"),
        F.count_if(v & (y == 0) & ~thr).alias("tn"), F.count_if(v & (y == 0) & thr).alias("fp"),
        F.count_if(v & (y == 1) & ~thr).alias("fn"), F.count_if(v & (y == 1) & thr).alias("tp"),
    )
    scores = metrics.prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return s.select("*", *[c.alias(k) for k, c in scores.items()])


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation of the default configuration, trained on the split's training rows and stored."""
    return train_and_store(spark, data_dir)[1]


def train_and_store(spark: SparkSession, data_dir: str, config: dict | Row | None = None,
                    models_dir: str | None = None,
                    feats: Features | None = None) -> tuple[str, DataFrame]:
    """Fit one configuration on the split's training rows, evaluate it, and store it.

    ``config`` is a configuration or a row of the ``experiments`` table.  The
    model, its configuration and its one-row evaluation are stored under a new
    run id inside ``models_dir`` (default: the session's work folder).  Returns
    that path, for ``load_model`` or ``score_requests``, and the evaluation.
    Callers that train several configurations pass the same ``feats``.
    """
    config = config_of(config) if isinstance(config, Row) else config or DEFAULT_CONFIG
    feats = feats or Features(spark, data_dir, persist=True)
    train = feats.split.where(F.col("split") == "train")
    validation = feats.split.where(F.col("split") == "validation")
    fitted = fit_model(train, config)
    path = f"{models_dir or work_dir(spark, 'models')}/{new_version()}"
    save_model(fitted, path)
    evaluation = evaluate_split(predict_proba(fitted.pipeline, train, ["result"]),
                                predict_proba(fitted.pipeline, validation, ["result"]))
    evaluation.write.parquet(f"{path}/evaluation")
    return path, spark.read.schema(evaluation.schema).parquet(f"{path}/evaluation")


def _preparation_sql(tail: str, requested: bool = False) -> str:
    """DuckDB text of the default configuration's slots (``slots``) and fit rows (``fr``)."""
    numeric, categorical = resolve_features(DEFAULT_CONFIG["features"])
    parts = []
    for i, f in enumerate(numeric):
        x = f"CAST({f} AS DOUBLE)"
        parts.append(
            f"SELECT {i} AS ord, '{f}' AS feature, CAST(NULL AS DOUBLE) AS category, m AS fill, "
            f"m AS center, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM ("
            f"SELECT (SELECT avg({x}) FROM fr) AS m, "
            f"(SELECT stddev_pop(coalesce({x}, (SELECT avg({x}) FROM fr))) FROM fr) AS sd) "
            f"WHERE m IS NOT NULL")
    for j, f in enumerate(categorical):
        parts.append(
            f"SELECT DISTINCT {len(numeric) + j} AS ord, '{f}' AS feature, "
            f"coalesce(CAST({f} AS DOUBLE), 0.0) AS category, 0.0 AS fill, "
            f"CAST(NULL AS DOUBLE) AS center, CAST(NULL AS DOUBLE) AS scale FROM fr")
    slots = ("SELECT CAST(row_number() OVER (ORDER BY ord, category) - 1 AS INTEGER) AS position, "
             "feature, category, fill, center, scale FROM (" + " UNION ALL ".join(parts) + ")")
    pick = "CASE s.feature " + " ".join(
        f"WHEN '{f}' THEN CAST(r.{f} AS DOUBLE)" for f in numeric + categorical) + " END"
    matrix = (f"SELECT r.ID, s.position, CASE WHEN s.center IS NOT NULL "
              f"THEN (coalesce({pick}, s.fill) - s.center) / s.scale "
              f"WHEN coalesce({pick}, 0.0) = s.category THEN 1.0 ELSE 0.0 END AS value "
              f"FROM {{rows}} r, slots s")
    ctes = {**labelled_ctes(), **(requested_ctes() if requested else {})}
    return with_ctes(tail, **ctes, fr=f"SELECT * FROM lp WHERE Season <= {FIT_LAST_SEASON}",
                     slots=slots, fm=matrix.format(rows="fr"),
                     rfm=matrix.format(rows="rp") if requested else "SELECT 1")


PREPROCESSING_FIT_SQL = _preparation_sql("SELECT * FROM slots")
FEATURE_MATRIX_SQL = _preparation_sql("SELECT * FROM fm")
REQUESTED_FEATURE_MATRIX_SQL = _preparation_sql("SELECT * FROM rfm", requested=True)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the default model on held-back seasons."""
    return calibration_table(validation_predictions(spark, data_dir))
