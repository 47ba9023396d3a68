"""Cases that once gave wrong results, with hand-worked values."""

from __future__ import annotations

import datetime as dt

from courtside.operators import reports
from courtside.plans import modeling, tables
from courtside.sources.tables import GAMES_SCHEMA
from courtside.streaming.streams import land_games, landed_games, landed_rejects

DAY = dt.datetime(2024, 1, 5)


def game(winner, loser, day=10, season=2024, w=70, lo=60):
    return (season, day, winner, w, loser, lo, "H", 0, DAY)


def test_reversed_request_finds_its_meetings(spark):
    games = spark.createDataFrame([game(7, 3), game(7, 3, day=20), game(3, 7, day=30)], GAMES_SCHEMA)
    asked = spark.createDataFrame([("r", 2024, 7, 3), ("s", 2024, 3, 7)], "ID string, Season int, team_a long, team_b long")
    got = {r["ID"]: (r["meetings"], r["team_a_wins"]) for r in reports.head_to_head(asked, games).collect()}
    assert got == {"r": (3, 2), "s": (3, 1)}


def test_models_see_replaced_games(spark, small_dir, tmp_path):
    for name in ("tourney_games", "seeds", "requests", "teams"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    games = spark.read.parquet(f"{small_dir}/regular_games.parquet")
    path = str(tmp_path / "regular_games.parquet")

    def means():
        return modeling.preprocessing_fit(spark, str(tmp_path)).collect()

    games.write.parquet(path)
    before = means()
    games.selectExpr(*[f"{c} * 2 AS {c}" if c.endswith("Score") else c for c in games.columns]) \
        .write.mode("overwrite").parquet(path)
    assert means() != before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_split_does_not_scan_regular_games(spark, small_dir, tmp_path):
    for name in ("tourney_games", "requests"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    assert tables.train_validation_split(spark, str(tmp_path)).count() > 0


def test_new_checkpoint_on_an_old_store_loses_and_doubles_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    for run, rows in enumerate(([game(1, 2)], [game(1, 2), game(3, 4), game(5, 5), game(5, 5)])):
        source = str(tmp_path / f"in{run}")
        spark.createDataFrame(rows, GAMES_SCHEMA).write.parquet(source)
        stream = spark.readStream.schema(GAMES_SCHEMA).parquet(source)
        land_games(stream, store, str(tmp_path / f"checkpoint{run}"), {"availableNow": True}).awaitTermination()
    assert sorted(r["WTeamID"] for r in landed_games(spark, store).collect()) == [1, 3]
    assert [(r["rule"], r["n_rows"], r["WTeamID"]) for r in landed_rejects(spark, store).collect()] == [("self_play", 2, 5)]
