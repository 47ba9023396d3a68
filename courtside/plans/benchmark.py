"""The seed-gap benchmark: a closed-form, model-free yardstick for every model.

``p = 1 / (1 + exp(slope * (seed_a - seed_b)))`` needs no training, so its
per-season reports show what any fitted model must beat, and a small slope
search scored by season-blocked folds exercises the same evaluation and
ranking code as the MLlib grid search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import metrics, search
from courtside.operators.reports import calibration_table
from courtside.plans.sql import labelled_ctes, with_ctes
from courtside.plans.tables import Features

BENCHMARK_SLOPE = 0.25
# Slopes tried by the benchmark search, as (candidate_id, slope).
BENCHMARK_GRID = ((1, 0.05), (2, 0.1), (3, 0.25), (4, 0.5), (5, 1.0))
# Season-blocked folds for the benchmark search: fold = Season mod 4.
SEASON_FOLDS = 4


def seed_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark probability and both 0/1 calls for every labelled game."""
    return metrics.seed_baseline_predictions(Features(spark, data_dir).labelled, BENCHMARK_SLOPE)


def _season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_summary(seed_baseline_predictions(spark, data_dir), ["Season"])


def accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of games whose winner the benchmark calls, per season."""
    return _season_summary(spark, data_dir).select("Season", "n", "accuracy")


def log_loss_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped mean log loss of the benchmark, per season."""
    return _season_summary(spark, data_dir).select("Season", "n", "log_loss")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted counts of the benchmark, a full 2 x 2 per season."""
    return metrics.confusion_cells(_season_summary(spark, data_dir), ["Season"])


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 for the benchmark, per season."""
    s = _season_summary(spark, data_dir)
    scores = metrics.prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return s.select("Season", "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in scores.items()])


def benchmark_fold_predictions(labelled: DataFrame) -> DataFrame:
    """Every grid slope's probability for every labelled game, with its season fold.

    The fan-out is the grid size (a literal array), not a join.
    """
    grid = F.array(*[F.struct(F.lit(i).alias("candidate_id"), F.lit(s).alias("slope"))
                     for i, s in BENCHMARK_GRID])
    rows = labelled.select("Season", "result", "team_a_seed_num", "team_b_seed_num",
                           F.inline(grid))
    return rows.select(
        "candidate_id", "slope", (F.col("Season") % SEASON_FOLDS).cast("int").alias("fold"),
        "result", metrics.seed_gap_probability(F.col("slope")).alias("pred"),
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark search: every slope's scores on every season fold."""
    preds = benchmark_fold_predictions(Features(spark, data_dir).labelled)
    return search.fold_scores(preds, ["candidate_id", "fold", "slope"]).select(
        "candidate_id", "fold", "slope", "n", "precision", "recall", "f1", "neg_log_loss")


def cv_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark slope's mean fold scores."""
    return search.cv_summary(fold_metrics(spark, data_dir), keep=["slope"])


def candidate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark slopes ranked by mean F1 and by mean negative log loss."""
    return search.candidate_ranks(cv_metric_summary(spark, data_dir))


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark search report, best log loss first."""
    board = search.leaderboard(cv_metric_summary(spark, data_dir))
    return board.select("position", "candidate_id", "slope", "mean_test_f1", "rank_test_f1",
                        "mean_test_neg_log_loss", "rank_test_neg_log_loss")


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark slope with the best mean negative log loss."""
    return search.best_candidate(cv_metric_summary(spark, data_dir)) \
        .select("candidate_id", "slope", "mean_test_neg_log_loss")


def _benchmark_sql(tail: str) -> str:
    sb = ("SELECT ID, Season, result, CASE WHEN team_a_seed_num IS NULL OR team_b_seed_num IS NULL "
          "THEN 0.5 ELSE 1.0 / (1.0 + exp(0.25 * (team_a_seed_num - team_b_seed_num))) END AS pred "
          "FROM lp")
    grid = " UNION ALL ".join(f"SELECT {i} AS candidate_id, CAST({s} AS DOUBLE) AS slope" for i, s in BENCHMARK_GRID)
    fp = ("SELECT g.candidate_id, g.slope, CAST(lp.Season % 4 AS INTEGER) AS fold, lp.result, "
          "CASE WHEN team_a_seed_num IS NULL OR team_b_seed_num IS NULL THEN 0.5 "
          "ELSE 1.0 / (1.0 + exp(g.slope * (team_a_seed_num - team_b_seed_num))) END AS pred "
          "FROM lp, g")
    fm = """
SELECT candidate_id, fold, slope, count(*) AS n,
  coalesce(count(*) FILTER (WHERE result = 1 AND pred > 0.5)::DOUBLE
           / nullif(count(*) FILTER (WHERE pred > 0.5), 0), 0) AS precision,
  coalesce(count(*) FILTER (WHERE result = 1 AND pred > 0.5)::DOUBLE
           / nullif(count(*) FILTER (WHERE result = 1), 0), 0) AS recall,
  -avg(CASE WHEN result = 1 THEN -ln(least(greatest(pred, 1e-15), 1 - 1e-15))
            ELSE -ln(1 - least(greatest(pred, 1e-15), 1 - 1e-15)) END) AS neg_log_loss
FROM fp GROUP BY candidate_id, fold, slope"""
    fm2 = ("SELECT candidate_id, fold, slope, n, precision, recall, "
           "coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, neg_log_loss "
           "FROM fm0")
    cv = "SELECT candidate_id, slope, " + ", ".join(
        f"list_sum(list({c} ORDER BY fold)) / count(*) AS mean_test_{c}"
        for c in ("precision", "recall", "f1", "neg_log_loss")) + " FROM fm GROUP BY candidate_id, slope"
    ss = """
SELECT Season, count(*) AS n,
  avg(CASE WHEN CAST(pred > 0.5 AS INTEGER) = result THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN result = 1 THEN -ln(least(greatest(pred, 1e-15), 1 - 1e-15))
           ELSE -ln(1 - least(greatest(pred, 1e-15), 1 - 1e-15)) END) AS log_loss,
  count(*) FILTER (WHERE result = 1 AND pred >= 0.5) AS tp,
  count(*) FILTER (WHERE result = 0 AND pred >= 0.5) AS fp,
  count(*) FILTER (WHERE result = 1 AND pred < 0.5) AS fn,
  count(*) FILTER (WHERE result = 0 AND pred < 0.5) AS tn
FROM sb GROUP BY Season"""
    return with_ctes(tail, **labelled_ctes(), sb=sb, g=grid, fp=fp, fm0=fm, fm=fm2, cv=cv, ss=ss)


SEED_BASELINE_PREDICTIONS_SQL = _benchmark_sql(
    "SELECT ID, Season, result, pred, CAST(pred >= 0.5 AS INTEGER) AS prediction, "
    "CAST(pred > 0.5 AS INTEGER) AS decision FROM sb")
ACCURACY_BY_SEASON_SQL = _benchmark_sql("SELECT Season, n, accuracy FROM ss")
LOG_LOSS_BY_SEASON_SQL = _benchmark_sql("SELECT Season, n, log_loss FROM ss")
CONFUSION_MATRIX_SQL = _benchmark_sql(
    "SELECT Season, 0 AS actual, 0 AS predicted, tn AS n FROM ss "
    "UNION ALL SELECT Season, 0, 1, fp FROM ss UNION ALL SELECT Season, 1, 0, fn FROM ss "
    "UNION ALL SELECT Season, 1, 1, tp FROM ss")
PRECISION_RECALL_F1_SQL = _benchmark_sql(
    "SELECT Season, tp, fp, fn, tn, p AS precision, r AS recall, "
    "coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM ("
    "SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p, "
    "coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r FROM ss)")
FOLD_METRICS_SQL = _benchmark_sql("SELECT * FROM fm")
CV_METRIC_SUMMARY_SQL = _benchmark_sql("SELECT * FROM cv")
CANDIDATE_RANK_SQL = _benchmark_sql(
    "SELECT candidate_id, CAST(rank() OVER (ORDER BY mean_test_f1 DESC) AS INTEGER) AS rank_test_f1, "
    "CAST(rank() OVER (ORDER BY mean_test_neg_log_loss DESC) AS INTEGER) AS rank_test_neg_log_loss "
    "FROM cv")
SEARCH_LEADERBOARD_SQL = _benchmark_sql(
    "SELECT CAST(row_number() OVER (ORDER BY mean_test_neg_log_loss DESC, candidate_id) AS INTEGER) "
    "AS position, candidate_id, slope, mean_test_f1, "
    "CAST(rank() OVER (ORDER BY mean_test_f1 DESC) AS INTEGER) AS rank_test_f1, "
    "mean_test_neg_log_loss, "
    "CAST(rank() OVER (ORDER BY mean_test_neg_log_loss DESC) AS INTEGER) AS rank_test_neg_log_loss "
    "FROM cv ORDER BY position")
BEST_CANDIDATE_SQL = _benchmark_sql(
    "SELECT candidate_id, slope, mean_test_neg_log_loss FROM cv "
    "ORDER BY mean_test_neg_log_loss DESC, candidate_id LIMIT 1")


def benchmark_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the seed benchmark: forecast versus observed win share per bin."""
    return calibration_table(seed_baseline_predictions(spark, data_dir))


BENCHMARK_CALIBRATION_SQL = _benchmark_sql(
    "SELECT CAST(least(floor(pred * 10), 9) AS INTEGER) AS bin, "
    "least(floor(pred * 10), 9) / 10.0 AS lower, (least(floor(pred * 10), 9) + 1) / 10.0 AS upper, "
    "count(*) AS games, avg(pred) AS mean_pred, avg(CAST(result AS DOUBLE)) AS win_share "
    "FROM sb GROUP BY 1, 2, 3")
