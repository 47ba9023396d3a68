"""End-to-end jobs: the dataset build, training, search and scoring obey their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from courtside.operators import checks
from courtside.operators.features import DEFAULT_CONFIG
from courtside.operators.models import load_config, load_model
from courtside.plans import modeling, pipeline, tables
from courtside.plans.tables import Features
from courtside.session import fresh_dir
from courtside.sources import storage
from courtside.sources.tables import Inputs
from tests.conftest import rows_of


def test_build_datasets_laws(spark, small_dir):
    out = fresh_dir(spark, "datasets")
    rows = pipeline.build_datasets(spark, small_dir, out=out)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    labelled = tables.labelled_pairs(spark, small_dir)
    parsed = tables.parse_requests(spark, small_dir)
    pool = labelled.count() - counts.get("holdout", 0)
    assert counts["validation"] == math.floor(0.2 * pool)
    assert counts["train"] + counts["validation"] == pool
    assert counts["test"] == parsed.count()
    held = rows.where("split = 'holdout'").select("ID")
    assert held.subtract(parsed.select("ID")).count() == 0
    # The published tables are the newest committed version and match the split.
    base = f"{out}/s1"
    train = pipeline.read_published(spark, base, "training_data", pipeline.LABELLED_SCHEMA)
    val = pipeline.read_published(spark, base, "validation_data", pipeline.LABELLED_SCHEMA)
    assert train.count() == counts["train"] and val.count() == counts["validation"]
    assert train.join(val, "ID", "left_semi").count() == 0
    # A rerun publishes a new version with the same tables.
    first = storage.current_version(spark, base)
    pipeline.build_datasets(spark, small_dir, out=out).count()
    assert storage.current_version(spark, base) != first
    again = pipeline.read_published(spark, base, "validation_data", pipeline.LABELLED_SCHEMA)
    assert sorted(r["ID"] for r in again.select("ID").collect()) == \
        sorted(r["ID"] for r in val.select("ID").collect())


def test_stored_experiment_is_trained_and_found_again(spark, small_dir):
    row = Inputs(spark, small_dir).experiments.where(
        "classifier = 'LogisticRegression' AND size(features) > 0").orderBy("experiment_id").first()
    path, report = modeling.train_and_store(spark, small_dir, row, fresh_dir(spark, "models"))
    r = report.first()
    assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_validation"]
    assert 0.0 <= r["validation_accuracy"] <= 1.0 and r["validation_log_loss"] > 0
    assert load_model(spark, path)[1] == modeling.config_of(row)


def test_a_stage_reads_its_own_inputs_only(spark, small_dir):
    early = pipeline.stage_scan(spark, small_dir, "s1")
    assert early.agg(F.max("Season")).first()[0] <= modeling.FIT_LAST_SEASON
    assert {f.rsplit("/", 3)[-3] for f in early.inputFiles()} == {"s1"}
    assert pipeline.stage_scan(spark, small_dir, "s2").count() == \
        tables.labelled_pairs(spark, small_dir).count()


def test_submission_covers_every_request(spark, small_dir):
    sub = pipeline.raw_to_submission(spark, small_dir)
    ids = {r["ID"] for r in sub.collect()}
    assert ids == {r["ID"] for r in tables.parse_requests(spark, small_dir).collect()}
    assert sub.where((F.col("pred") <= 0) | (F.col("pred") >= 1)).count() == 0


def test_a_stopped_search_goes_on_where_it_ended(spark, small_dir):
    grid = [(1, "LogisticRegression", {"C": 1.0}), (2, "LogisticRegression", {"C": 10.0})]
    results = fresh_dir(spark, "searches")
    train = Features(spark, small_dir, persist=True).split.where("split = 'train'")

    def fits(most=None):
        rows = pipeline.cross_validate(train, grid, DEFAULT_CONFIG["features"], results, most).collect()
        return {(r["candidate_id"], r["fold"]): r for r in rows}

    first = fits(3)
    assert len(first) == 3 and {r["attempt"] for r in first.values()} == {1}
    _, board = pipeline.search_models(spark, small_dir, grid, fresh_dir(spark, "models"), results)
    second = fits()
    assert len(second) == 8 and all(second[k] == r for k, r in first.items())
    assert {r["attempt"] for k, r in second.items() if k not in first} == {2}
    whole = pipeline.search_models(spark, small_dir, grid, fresh_dir(spark, "models"))[1]
    assert rows_of(board) == rows_of(whole)


def test_an_enrichment_that_changes_the_number_of_rows_is_refused(spark):
    assert checks.enriched(spark.range(5), lambda df: df.withColumn("x", F.lit(1)), "kept").count() == 5
    with pytest.raises(ValueError, match="5 rows became 4"):
        checks.enriched(spark.range(5), lambda df: df.where("id > 0"), "lost")


def test_small_grid_ranks_agree_with_means(spark, small_dir):
    grid = [(1, "MLPClassifier", {"hidden_layer_sizes": [4], "solver": "lbfgs"}),
            (2, "LogisticRegression", {"C": 1.0}),
            (3, "RandomForestClassifier", {"n_estimators": 10})]
    path, board = pipeline.search_models(spark, small_dir, grid, fresh_dir(spark, "models"))
    report = board.collect()
    best = min(report, key=lambda r: (r["rank_test_neg_log_loss"], r["candidate_id"]))
    assert load_config(spark, path)["classifier"] == best["family"]
    requested = tables.requested_pairs(spark, small_dir)
    scored = pipeline.score_requests(spark, path, requested, fresh_dir(spark, "submissions"))
    assert scored.count() == requested.count()
    assert [r["candidate_id"] for r in sorted(report, key=lambda r: r["candidate_id"])] == [1, 2, 3]
    for metric, rank in (("mean_test_f1", "rank_test_f1"),
                         ("mean_test_neg_log_loss", "rank_test_neg_log_loss")):
        for r in report:
            better = sum(1 for o in report if o[metric] > r[metric])
            assert r[rank] == 1 + better
