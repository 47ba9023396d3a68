"""End-to-end jobs: build the datasets, search, score requests and write submissions.

Outputs that a later run replaces (the datasets of a stage, the predictions
of a model) are published as new versions (see ``sources.storage``), so a
run that stops half way never exposes a partial table and a rerun gives the
same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import checks, games, prepare, requests, search, seeds, splits
from courtside.operators.features import DEFAULT_CONFIG, resolve_features
from courtside.operators.models import (
    FittedModel,
    fit_classifier,
    fit_model,
    load_model,
    predict_proba,
    save_model,
)
from courtside.operators.pairs import (
    LABEL_COLUMNS,
    SEED_COLUMNS,
    labelled_pairs,
    requested_pairs,
    stat_columns,
)
from courtside.plans.modeling import FIT_LAST_SEASON, fit_rows
from courtside.plans.tables import Features
from courtside.session import fresh_dir, stored, work_dir
from courtside.sources import storage
from courtside.sources.csv import WRITE_OPTIONS, read_dataset, write_dataset
from courtside.sources.stages import stage_dir, write_stage
from courtside.sources.tables import Inputs

LABELLED_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("ID", T.StringType()), ("Season", T.IntegerType()), ("DayNum", T.IntegerType()),
        ("team_a", T.LongType()), ("team_b", T.LongType()), ("score_a", T.IntegerType()),
        ("score_b", T.IntegerType()), ("result", T.IntegerType()),
        ("team_a_seed", T.StringType()), ("team_b_seed", T.StringType()),
        ("team_a_seed_num", T.IntegerType()), ("team_b_seed_num", T.IntegerType()),
    ]]
    + [T.StructField(c, T.LongType() if c.startswith("count_games")
                     else T.IntegerType() if ("_min_" in c or "_max_" in c) else T.DoubleType())
       for c in stat_columns("a") + stat_columns("b")]
)
assert [f.name for f in LABELLED_SCHEMA] == LABEL_COLUMNS + SEED_COLUMNS + stat_columns("a") \
    + stat_columns("b")


# --- dataset build -----------------------------------------------------------------------

def build_datasets(spark: SparkSession, data_dir: str, out: str | None = None,
                   stage: str = "s1") -> DataFrame:
    """Validate the inputs, build the labelled, split and requested tables, and publish them.

    Steps: declared-schema reads; game, seed and request checks with the
    rejected rows quarantined; row counts kept through every enrichment;
    an exact training/validation split checked disjoint and free of
    requested ids; the all, training, validation and test tables written
    as CSV with a header into a new version of ``<out>/<stage>``, committed
    only once every table is complete.  Returns the split of every row.
    """
    base = f"{out or work_dir(spark, 'datasets')}/{stage}"
    feats = Features(spark, data_dir, persist=True)
    inp = feats.inputs
    quarantine = {
        "rejected_regular_games": games.rejected_games(inp.regular_games),
        "rejected_tourney_games": games.quarantine(
            games.game_violations(inp.tourney_games, pair_rule=True),
            (*games.REJECT_RULES, games.PAIR_RULE)),
        "seed_problems": seeds.seed_problems(inp.seeds),
        "rejected_requests": requests.request_problems(inp.requests, inp.seeds)
        .where(F.col("rule") == "malformed"),
    }

    feats.labelled = checks.enriched(
        feats.labels, lambda rows: labelled_pairs(rows, feats.seed_nums, feats.stats), "labelled pairs")
    feats.requested = checks.enriched(
        feats.parsed, lambda rows: requested_pairs(rows, feats.seed_nums, feats.stats, inp.teams), "requested pairs")

    split = feats.split
    train = split.where(F.col("split") == "train").drop("split")
    validation = split.where(F.col("split") == "validation").drop("split")
    checks.assert_empty(checks.split_overlaps(train, validation, feats.requested), "split")

    version = storage.new_version()
    path = storage.version_path(base, version)
    for name, df in quarantine.items():
        df.write.parquet(f"{path}/quarantine/{name}")
    write_dataset(feats.labelled, f"{path}/all_data")
    write_dataset(train, f"{path}/training_data")
    write_dataset(validation, f"{path}/validation_data")
    write_dataset(feats.requested, f"{path}/test_data")
    storage.commit(spark, base, version, note=f"stage {stage}")
    return _split_of_every_row(feats)


def _split_of_every_row(feats: Features) -> DataFrame:
    labelled_ids = feats.labelled.select("ID", "Season", "team_a", "team_b", "result") \
        .join(feats.split.select("ID", "split"), "ID", "left") \
        .select("ID", F.lit("labelled").alias("kind"), "Season", "team_a", "team_b", "result",
                F.coalesce("split", F.lit("holdout")).alias("split"))
    requested_ids = feats.requested.select(
        "ID", F.lit("requested").alias("kind"), "Season", "team_a", "team_b",
        F.lit(None).cast("int").alias("result"), F.lit("test").alias("split"))
    return labelled_ids.unionByName(requested_ids)


def read_published(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of the newest committed dataset version under ``base``."""
    return read_dataset(spark, f"{storage.current_path(spark, base)}/{name}", schema)


# --- scoring -----------------------------------------------------------------------------

def score_requests(spark: SparkSession, model_path: str, requested: DataFrame,
                   out_base: str) -> DataFrame:
    """Score requested pairs with a stored model and publish predictions and submission.

    Only the stored configuration's ``features`` are needed.  Predictions
    keep every input column plus ``pred``; the submission has ``ID`` and
    ``pred`` only.  Both replace earlier outputs of the same model.
    """
    model, _ = load_model(spark, model_path)
    scored = stored(predict_proba(model, requested, requested.columns))
    path = storage.publish(spark, out_base, {
        "predictions": scored,
        "submission": scored.select("ID", "pred"),
    }, fmt="csv", **WRITE_OPTIONS)
    return read_dataset(spark, f"{path}/submission",
                        T.StructType([T.StructField("ID", T.StringType()),
                                      T.StructField("pred", T.DoubleType())]))


def store_default_model(spark: SparkSession, train: DataFrame) -> str:
    """Fit the default model and store it; returns its path."""
    fitted = fit_model(train, DEFAULT_CONFIG)
    path = f"{work_dir(spark, 'models')}/{storage.new_version()}"
    save_model(fitted, path)
    return path


def score_with_default_model(spark: SparkSession, feats: Features) -> DataFrame:
    """Store the default model, fitted on the rows up to 2015, and score every request with it reloaded."""
    model_path = store_default_model(spark, fit_rows(feats.labelled))
    model_id = model_path.rsplit("/", 1)[-1]
    return score_requests(spark, model_path, feats.requested,
                          f"{work_dir(spark, 'submissions')}/{model_id}")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the default model (fit rows up to 2015), reload it and score every request."""
    return score_with_default_model(spark, Features(spark, data_dir, persist=True))


def backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pairings that were played, scored by the stored default model, with results."""
    feats = Features(spark, data_dir, persist=True)
    scored = score_with_default_model(spark, feats)
    return feats.labelled.select("ID", "Season", "result").join(scored, "ID")


def raw_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw inputs to a scored submission: build, train on 'train' rows, store, score."""
    out = fresh_dir(spark, "datasets")  # a run's own folder: builds on other inputs cannot mix in
    build_datasets(spark, data_dir, out=out)
    base = f"{out}/s1"
    train = read_published(spark, base, "training_data", LABELLED_SCHEMA)
    test = read_published(spark, base, "test_data", requested_schema())
    model_path = store_default_model(spark, train)
    model_id = model_path.rsplit("/", 1)[-1]
    return score_requests(spark, model_path, test, f"{work_dir(spark, 'submissions')}/{model_id}")


def requested_schema() -> T.StructType:
    base = [f for f in LABELLED_SCHEMA if f.name not in ("DayNum", "score_a", "score_b", "result")]
    teams = [T.StructField(f"{c}_{s}", t) for s in ("a", "b") for c, t in [
        ("TeamName", T.StringType()), ("FirstD1Season", T.IntegerType()),
        ("LastD1Season", T.IntegerType())]]
    return T.StructType(base + teams)


# --- grid search -------------------------------------------------------------------------

# The search grid: (candidate_id, family, parameters), in report order.
SEARCH_GRID = [
    *[(i + 1, "MLPClassifier", {"hidden_layer_sizes": list(h), "solver": s})
      for i, (h, s) in enumerate((h, s) for h in ((64, 16, 16), (16, 16), (8, 8), (4,))
                                 for s in ("lbfgs", "adam"))],
    *[(9 + i, "LogisticRegression", {"C": c}) for i, c in enumerate((0.1, 1.0, 10.0, 100.0))],
    (13, "RandomForestClassifier", {"n_estimators": 10}),
    (14, "RandomForestClassifier", {"n_estimators": 100}),
]

N_FOLDS = 4

GRID_SCHEMA = ("candidate_id int, family string, hidden_layer_sizes array<int>, solver string, "
               "C double, n_estimators int")


# What the search keeps of each fit: its scores on the fold that it was not fitted on.
FITS_SCHEMA = ("candidate_id int, fold int, attempt int, n long, precision double, recall double, "
               "f1 double, neg_log_loss double")


def cross_validate(train: DataFrame, grid: list[tuple[int, str, dict]], features: list[str],
                   results: str, most: int | None = None, parallelism: int = 8) -> DataFrame:
    """Scores of every candidate on every fold, as kept in the folder ``results``.

    Folds are the four class-balanced folds of ``stratified_folds``.  Only fits
    that ``results`` lacks are made (``most`` of them, if given), and each
    stores its scores when it ends, so a search that stops loses none.
    ``attempt`` numbers the calls that added fits.  The preparation is fitted
    on each fold's three training folds only; it does not depend on the
    candidate, so it is fitted once per fold and its vectors are cached for all
    candidates.  The fits run concurrently as separate Spark jobs.
    """
    spark = train.sparkSession
    known = storage.entries(spark, results, FITS_SCHEMA).select("candidate_id", "fold", "attempt").collect()
    done, attempt = {(r[0], r[1]) for r in known}, 1 + max((r[2] for r in known), default=0)
    missing = [(c, k) for k in range(N_FOLDS) for c in grid if (c[0], k) not in done][:most]
    folds = splits.stratified_folds(train)
    numeric, categorical = resolve_features(features)
    fold_data = {}
    for k in sorted({k for _, k in missing}):
        fit_part = folds.where(F.col("fold") != k)
        slots = prepare.fit_slots(fit_part, numeric, categorical)
        prep = PipelineModel(stages=prepare.preprocessing_stages(slots))
        vec = prep.transform(fit_part).select(
            prepare.FEATURES_COL, F.col("result").cast("double").alias("label")).persist()
        test = prep.transform(folds.where(F.col("fold") == k)).select("result", prepare.FEATURES_COL).persist()
        fold_data[k] = len(slots), vec, vec.count(), test

    def fit_one(task):
        (candidate, family, params), k = task
        n_slots, vec, n, test = fold_data[k]
        model = fit_classifier({"classifier": family, "parameters": params}, vec, n, n_slots)
        preds = model.transform(test).select(
            F.lit(candidate).alias("candidate_id"), F.lit(k).alias("fold"), F.lit(attempt).alias("attempt"), "result",
            vector_to_array("probability").getItem(1).alias("pred"))
        storage.add_entry(search.fold_scores(preds, ["candidate_id", "fold", "attempt"]), results, f"{candidate}-{k}")

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(fit_one, missing))
    finally:
        for _, vec, _, test in fold_data.values():
            vec.unpersist()
            test.unpersist()
    return storage.entries(spark, results, FITS_SCHEMA)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the default grid; the best candidate is refitted and stored."""
    return search_models(spark, data_dir)[1]


def search_models(spark: SparkSession, data_dir: str, grid: list | None = None,
                  models_dir: str | None = None, results: str | None = None) -> tuple[str, DataFrame]:
    """Cross-validate the grid on the split's training rows, rank it, refit and store the best.

    A search given the ``results`` folder of one that stopped goes on from
    there.  Returns the path of the stored model, for ``load_model`` or
    ``score_requests``, and the leaderboard, which is stored beside it.
    """
    grid = grid or SEARCH_GRID
    feats = Features(spark, data_dir, persist=True)
    train = feats.split.where(F.col("split") == "train")
    fits = cross_validate(train, grid, DEFAULT_CONFIG["features"], results or fresh_dir(spark, "searches"))
    summary = search.cv_summary(fits)
    board = summary.join(search.candidate_ranks(summary), "candidate_id")
    params = spark.createDataFrame(
        [(cid, fam, p.get("hidden_layer_sizes"), p.get("solver"), p.get("C"),
          p.get("n_estimators")) for cid, fam, p in grid], GRID_SCHEMA)
    report = params.join(board, "candidate_id").select(
        "candidate_id", "family", "hidden_layer_sizes", "solver", "C", "n_estimators",
        "mean_test_f1", "rank_test_f1", "mean_test_neg_log_loss", "rank_test_neg_log_loss")
    best = search.best_candidate(summary).first()["candidate_id"]
    _, family, p = next(g for g in grid if g[0] == best)
    fitted: FittedModel = fit_model(train, {**DEFAULT_CONFIG, "classifier": family,
                                            "parameters": p})
    path = f"{models_dir or work_dir(spark, 'models')}/{storage.new_version()}"
    save_model(fitted, path)
    report.write.parquet(f"{path}/leaderboard")
    return path, spark.read.schema(report.schema).parquet(f"{path}/leaderboard")


def search_resume(spark: SparkSession, data_dir: str, grid: list | None = None, stop_after: int = 30) -> DataFrame:
    """A search that ends after ``stop_after`` fits and a second one that makes the rest: all fits' scores."""
    results = fresh_dir(spark, "searches")
    train = Features(spark, data_dir, persist=True).split.where(F.col("split") == "train")
    cross_validate(train, grid or SEARCH_GRID, DEFAULT_CONFIG["features"], results, most=stop_after)
    search_models(spark, data_dir, grid, results=results)
    return storage.entries(spark, results, FITS_SCHEMA)


# --- stages and round trips --------------------------------------------------------------

def stage_scan(spark: SparkSession, data_dir: str, stage: str = "s1") -> DataFrame:
    """Labelled pairs of one competition stage, built from that stage's own inputs only.

    Stage 's1' knows the seasons up to ``FIT_LAST_SEASON``, stage 's2' every
    season.  Both versions of the inputs are written first.
    """
    inputs = Inputs(spark, data_dir)
    whole = {name: getattr(inputs, name)
             for name in ("regular_games", "tourney_games", "seeds", "requests", "teams")}
    early = {name: df.where(F.col("Season") <= FIT_LAST_SEASON) if "Season" in df.columns else df
             for name, df in whole.items()}
    root = fresh_dir(spark, "stages")
    write_stage(early, root, "s1")
    write_stage(whole, root, "s2")
    return Features(spark, stage_dir(root, stage)).labelled


def build_stages(spark: SparkSession, root: str, stages: list[str], out: str | None = None) -> DataFrame:
    """Build the datasets of each stage under ``root`` from that stage's inputs alone.

    Every stage has its own versions under ``out``, so building one again
    leaves the others as they are.  Returns the split of every row per stage.
    """
    return reduce(DataFrame.unionByName, [
        build_datasets(spark, stage_dir(root, s), out=out, stage=s).select(F.lit(s).alias("stage"), "*")
        for s in stages])


def dataset_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table as CSV with a header and read it back with its schema."""
    labelled = Features(spark, data_dir).labelled
    path = fresh_dir(spark, "csv_roundtrip")
    write_dataset(labelled, path)
    back = read_dataset(spark, path, LABELLED_SCHEMA)
    return back.select("ID", "Season", "team_a_seed", "team_a_seed_num", "score_std_a",
                       "score_mean_b", "count_games_b")
