"""Exact splits and folds, and the evaluation aggregates against known values."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from courtside.operators import metrics, splits


def _pool(spark, n: int, parts: int):
    ids = spark.range(n).select(F.concat(F.lit("2001_"), F.col("id").cast("string")).alias("ID"),
                                (F.col("id") % 3 == 0).cast("int").alias("result"))
    return ids.repartition(parts)


def test_validation_split_is_exact_and_partition_independent(spark):
    a = splits.validation_split(_pool(spark, 1983, 1))
    b = splits.validation_split(_pool(spark, 1983, 7))
    va = {r["ID"] for r in a.where("split = 'validation'").collect()}
    vb = {r["ID"] for r in b.where("split = 'validation'").collect()}
    assert len(va) == 396 and va == vb
    assert a.count() == 1983


def test_folds_are_balanced_per_class(spark):
    folds = splits.stratified_folds(_pool(spark, 1001, 5))
    counts = {(r["result"], r["fold"]): r["count"]
              for r in folds.groupBy("result", "fold").count().collect()}
    for cls in (0, 1):
        sizes = [counts.get((cls, k), 0) for k in range(4)]
        assert max(sizes) - min(sizes) <= 1
    again = splits.stratified_folds(_pool(spark, 1001, 2))
    assert {(r["ID"], r["fold"]) for r in folds.collect()} == \
        {(r["ID"], r["fold"]) for r in again.collect()}


def test_cuts_equal_those_of_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "SMALL_BUCKET", 1)  # counts go on down to single rows
    for n in (0, 1, 3, 6000):
        pool = _pool(spark, n, 3)
        place = {r["ID"]: hashlib.md5(f"7:{r['ID']}".encode()).hexdigest() for r in pool.collect()}
        got = splits.stratified_folds(pool).collect()
        for label in (0, 1):
            order = sorted((r["ID"] for r in got if r["result"] == label), key=place.get)
            ends = [len(order) * i // 4 for i in range(1, 4)]
            assert {r["ID"]: r["fold"] for r in got if r["result"] == label} == \
                {i: sum(at >= e for e in ends) for at, i in enumerate(order)}


def _scored(spark, cells):
    rows = []
    for (y, p), n in cells.items():
        rows += [(y, 0.9 if p == 1 else 0.1)] * n
    return spark.createDataFrame(rows, "result int, pred double")


def test_published_confusion_matrix_gives_published_scores(spark):
    df = _scored(spark, {(0, 0): 120, (0, 1): 54, (1, 0): 61, (1, 1): 161})
    s = metrics.binary_summary(df, [])
    r = s.select("*", *[c.alias(k) for k, c in
                        metrics.prf(F.col("tp"), F.col("fp"), F.col("fn")).items()]).first()
    assert r["accuracy"] == pytest.approx(0.7095959595959596, abs=1e-15)
    assert r["precision"] == pytest.approx(0.7488372093023256, abs=1e-15)
    assert r["recall"] == pytest.approx(0.7252252252252253, abs=1e-15)
    assert r["f1"] == pytest.approx(0.736842105263158, abs=1e-15)


def test_metric_edge_cases(spark):
    # Label 1 with p = 0 costs -ln(1e-15); p = 0.5 is 1 by threshold, 0 by decision.
    df = spark.createDataFrame([(1, 0.0)], "result int, pred double")
    assert metrics.binary_summary(df, []).first()["log_loss"] == pytest.approx(34.538776, 1e-6)
    half = spark.createDataFrame([(1, 0.5)], "result int, pred double")
    r = half.select(metrics.threshold_label("pred"), metrics.decision_label("pred")).first()
    assert tuple(r) == (1, 0)
    only_ones = metrics.binary_summary(
        spark.createDataFrame([(1, 0.9), (1, 0.8)], "result int, pred double"), [])
    cells = {(r["actual"], r["predicted"]): r["n"]
             for r in metrics.confusion_cells(only_ones, []).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}
    none = metrics.binary_summary(
        spark.createDataFrame([(1, 0.1), (0, 0.2)], "result int, pred double"), [])
    r = none.select(*[c.alias(k) for k, c in
                      metrics.prf(F.col("tp"), F.col("fp"), F.col("fn")).items()]).first()
    assert tuple(r) == (0.0, 0.0, 0.0)
