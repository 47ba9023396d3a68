"""CSV round trips, versioned publishing, delivery merges and streaming restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from courtside.operators import games
from courtside.plans import incremental, pipeline
from courtside.session import fresh_dir
from courtside.sources import storage
from courtside.sources.tables import GAMES_SCHEMA, Inputs
from courtside.streaming.streams import (
    compact_changelog,
    land_games,
    landed_games,
    latest_by_key,
    read_current,
    stream_season_stats,
)
from tests.conftest import rows_of


def _write(path: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "wb") as f:
        f.write(text.encode("utf-8"))


HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT,ingested_at"


def test_publish_exposes_only_committed_versions(spark):
    base = fresh_dir(spark, "pub")
    assert storage.current_version(spark, base) is None
    first = storage.publish(spark, base, {"t": spark.range(3)})
    # A version written but never committed stays invisible.
    spark.range(5).write.parquet(storage.version_path(base, storage.new_version()) + "/t")
    assert storage.current_path(spark, base) == first
    second = storage.publish(spark, base, {"t": spark.range(4)})
    assert spark.read.parquet(storage.current_path(spark, base) + "/t").count() == 4
    assert second != first


def test_merge_is_resumable_and_reapplying_is_harmless(spark, small_dir):
    games_df = Inputs(spark, small_dir).regular_games
    root = fresh_dir(spark, "merge")
    days = sorted(r[0] for r in games_df.select(F.date_format("ingested_at", "yyyy-MM-dd")).distinct().collect())
    first_half = games_df.where(F.date_format("ingested_at", "yyyy-MM-dd") <= days[len(days) // 2])
    incremental.merge_team_season_stats(spark, root, first_half, per_commit=len(days))
    n_commits = len(incremental.DeliveryStore(spark, root).commits())
    full = incremental.merge_team_season_stats(spark, root, games_df, per_commit=len(days) // 3)
    assert rows_of(full) == rows_of(games.team_season_stats(games_df))
    again = incremental.merge_team_season_stats(spark, root, games_df, per_commit=len(days))
    assert rows_of(again) == rows_of(full)
    assert len(incremental.DeliveryStore(spark, root).commits()) > n_commits


def test_a_commit_writes_only_the_seasons_it_touches(spark):
    # Two made-up seasons; a later delivery adds a game to the second one.
    rows = [(s, 10 + i, 1101 + i, 70 + i, 1105, 60, "H", 0, dt.datetime(2022, 5, 1 + s - 2020)) for s in (2020, 2021)
            for i in range(3)]
    late = [(2021, 99, 1101, 90, 1102, 50, "N", 0, dt.datetime(2022, 6, 1))]
    early, both = (spark.createDataFrame(r, GAMES_SCHEMA) for r in (rows, rows + late))
    root = fresh_dir(spark, "merge")

    def files(table) -> set[str]:
        return {f for f in table.inputFiles() if "Season=2020" in f}

    before = files(incremental.merge_team_season_stats(spark, root, early, per_commit=10))
    after = incremental.merge_team_season_stats(spark, root, both, per_commit=10)
    assert files(after) == before and len(before) == 1
    newest = incremental.DeliveryStore(spark, root).commits()[-1]
    assert newest.seasons == [2021]
    written = glob.glob(f"{root.removeprefix('file:')}/*/attempt={newest.attempt}/Season=*")
    assert written and all(w.endswith("Season=2021") for w in written)
    assert rows_of(after) == rows_of(games.team_season_stats(both))


def test_stream_restart_counts_every_row_once(spark, small_dir):
    games_df = Inputs(spark, small_dir).regular_games
    feed = fresh_dir(spark, "feed")
    halves = games_df.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(feed)
    out = fresh_dir(spark, "stream")
    source = spark.readStream.schema(GAMES_SCHEMA).option("maxFilesPerTrigger", 1)
    stream_season_stats(source.parquet(feed), f"{out}/store", f"{out}/ck").awaitTermination()
    log = f"{out}/store/changelog"
    # Compact what has arrived so far; later reads combine the snapshot and newer changes.
    keys = ["Season", "team"]
    compact_changelog(spark, log, keys, f"{out}/snap")
    # The second half arrives after a stop, with a repeat of the first half.
    halves[1].unionByName(halves[0].limit(50)).coalesce(1).write.mode("append").parquet(feed)
    stream_season_stats(source.parquet(feed), f"{out}/store", f"{out}/ck").awaitTermination()
    want = rows_of(games.team_season_stats(games_df))
    assert rows_of(latest_by_key(spark.read.parquet(log), keys)) == want
    assert rows_of(read_current(spark, log, keys, f"{out}/snap")) == want
    compact_changelog(spark, log, keys, f"{out}/snap")
    assert rows_of(read_current(spark, log, keys, f"{out}/snap")) == want

    landing = fresh_dir(spark, "landing")
    land_games(source.parquet(feed), f"{landing}/store", f"{landing}/ck").awaitTermination()
    clean = landed_games(spark, f"{landing}/store").select(*GAMES_SCHEMA.fieldNames())
    assert rows_of(clean) == rows_of(games.clean_games(games_df))
    # Copies of one row arriving together and again later still land once.
    hot = games_df.limit(1)
    hot_feed, hot_store = fresh_dir(spark, "feed"), fresh_dir(spark, "landing")
    reduce(DataFrame.unionByName, [hot] * 200).coalesce(1).write.parquet(hot_feed)
    land_games(source.parquet(hot_feed), hot_store, f"{hot_store}_ck").awaitTermination()
    reduce(DataFrame.unionByName, [hot] * 50).coalesce(1).write.mode("append").parquet(hot_feed)
    land_games(source.parquet(hot_feed), hot_store, f"{hot_store}_ck").awaitTermination()
    assert landed_games(spark, hot_store).count() == 1


def test_unknown_store_reads_as_empty(spark):
    with pytest.raises(AnalysisException):
        spark.read.parquet(fresh_dir(spark, "nothing")).count()
    assert incremental.DeliveryStore(spark, fresh_dir(spark, "nothing")).commits() == []


def _game_feed_batch(spark, path, rows):
    import datetime as dt

    full = [(s, d, w, ws, lo, ls, loc, 0, dt.datetime(2021, 3, 1) + dt.timedelta(days=d))
            for s, d, w, ws, lo, ls, loc in rows]
    spark.createDataFrame(full, GAMES_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_request_stream_scores_each_id_once(spark, small_dir):
    from courtside.operators.features import DEFAULT_CONFIG
    from courtside.operators.models import fit_model, save_model
    from courtside.plans.tables import Features
    from courtside.streaming.streams import answered_requests, stream_scores

    feats = Features(spark, small_dir, persist=True)
    model_path = fresh_dir(spark, "models")
    save_model(fit_model(feats.labelled, DEFAULT_CONFIG), model_path)
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "scores")
    ids = [r["ID"] for r in feats.parsed.limit(20).collect()]
    source = spark.readStream.schema("ID string").option("maxFilesPerTrigger", 1)
    # The same requests arrive twice, the second time padded.
    spark.createDataFrame([(i,) for i in ids], "ID string").write.parquet(feed)
    stream_scores(spark, source.parquet(feed), model_path, feats.seed_nums, feats.stats,
                  feats.inputs.teams, out, f"{out}_ck").awaitTermination()
    spark.createDataFrame([(f" {i}\r",) for i in ids], "ID string").write.mode("append") \
        .parquet(feed)
    stream_scores(spark, source.parquet(feed), model_path, feats.seed_nums, feats.stats,
                  feats.inputs.teams, out, f"{out}_ck").awaitTermination()
    got = answered_requests(spark, out).collect()
    assert sorted(r["ID"] for r in got) == sorted(ids)
    # A query that starts anew on the same answers asks for nothing twice either.
    stream_scores(spark, source.parquet(feed), model_path, feats.seed_nums, feats.stats,
                  feats.inputs.teams, out, f"{out}_other").awaitTermination()
    assert answered_requests(spark, out).count() == len(ids)
