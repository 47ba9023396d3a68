"""Evaluation of win probabilities, as aggregations over (label, probability) tables.

One aggregation serves a single model, a per-season report and a whole
search: the grouping columns decide.  Two 0/1 rules are kept apart:

* the *threshold* rule, ``p >= 0.5`` predicts 1 (confusion counts,
  precision, recall and F1 of a held-out report);
* the classifier's own *decision* rule, ``p > 0.5`` predicts 1, where a
  probability of exactly 0.5 gives class 0 (accuracy and search scores).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
EPS = 1e-15
THRESHOLD = 0.5


def threshold_label(p: str | Column, threshold: float = THRESHOLD) -> Column:
    """1 when ``p >= threshold``."""
    p = F.col(p) if isinstance(p, str) else p
    return (p >= F.lit(threshold)).cast("int")


def decision_label(p: str | Column) -> Column:
    """The classifier's own call: 1 only when ``p > 0.5``."""
    p = F.col(p) if isinstance(p, str) else p
    return (p > F.lit(THRESHOLD)).cast("int")


def log_loss_term(y: str | Column, p: str | Column) -> Column:
    """``-(y ln q + (1 - y) ln(1 - q))`` with ``q`` clipped away from 0 and 1."""
    y = F.col(y) if isinstance(y, str) else y
    p = F.col(p) if isinstance(p, str) else p
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -F.when(y == 1, F.log(q)).otherwise(F.log(F.lit(1.0) - q))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def prf(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Precision, recall and F1 of class 1; each is 0 when its denominator is 0."""
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}


def binary_summary(df: DataFrame, by: Sequence[str], label: str = "result",
                   prob: str = "pred") -> DataFrame:
    """Per group: n, accuracy, log loss and confusion counts under both rules.

    Columns: ``n``, ``accuracy`` (decision rule), ``log_loss`` (clipped),
    ``tp fp fn tn`` (threshold rule) and ``d_tp d_fp d_fn d_tn`` (decision
    rule).  One partial-and-final aggregation; no row reaches the driver.
    """
    y = F.col(label)
    thr = F.col(prob) >= F.lit(THRESHOLD)
    dec = F.col(prob) > F.lit(THRESHOLD)
    counts = {
        "tp": (y == 1) & thr, "fp": (y == 0) & thr, "fn": (y == 1) & ~thr, "tn": (y == 0) & ~thr,
        "d_tp": (y == 1) & dec, "d_fp": (y == 0) & dec, "d_fn": (y == 1) & ~dec,
        "d_tn": (y == 0) & ~dec,
    }
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((decision_label(prob) == y).cast("double")).alias("accuracy"),
        F.avg(log_loss_term(label, prob)).alias("log_loss"),
        *[F.count_if(c).alias(name) for name, c in counts.items()],
    )


def confusion_cells(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """The four (actual, predicted) cells of each group, zeros included."""
    def cell(actual: int, predicted: int, count: str) -> Column:
        return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"),
                        F.col(count).alias("n"))

    cells = F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))
    return summary.select(*by, F.inline(cells))


def seed_gap_probability(slope: float | Column = 0.25) -> Column:
    """Closed-form benchmark: ``1 / (1 + exp(slope * (seed_a - seed_b)))``, 0.5 without seeds.

    A better (lower) seed line for ``team_a`` gives a probability above 0.5.
    """
    s = F.lit(slope) if not isinstance(slope, Column) else slope
    a, b = F.col("team_a_seed_num"), F.col("team_b_seed_num")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(s * (a - b).cast("double")))
    return F.when(a.isNull() | b.isNull(), F.lit(0.5)).otherwise(p)


def seed_baseline_predictions(labelled: DataFrame, slope: float = 0.25) -> DataFrame:
    """The benchmark's probability for every labelled game, with both 0/1 rules."""
    return labelled.select("ID", "Season", "result", seed_gap_probability(slope).alias("pred")) \
        .withColumns({"prediction": threshold_label("pred"), "decision": decision_label("pred")})
