"""Ratings, official results, title odds and champions on rows with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import official, ratings
from courtside.operators.games import canonical_pairs, clean_games, season_stats, stack_sides
from courtside.plans import tables
from courtside.sources.tables import RESULTS_FEED_SCHEMA, Inputs
from courtside.streaming.streams import publish_official_games, stream_official_results
from tests.conftest import duck, odd_dir, rows_of, sql_rows

SQL_CASES = {
    "reconcile_results": (tables.reconcile_results, official.RESULT_DIFFERENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_duckdb(spark, small_dir, name):
    job, sql = SQL_CASES[name]
    for folder in filter(None, (small_dir, odd_dir())):
        got = rows_of(job(spark, folder))
        assert got and got == sql_rows(duck(folder), sql)


def test_ratings_equal_the_dense_solution(spark, small_dir):
    pairs = canonical_pairs(clean_games(Inputs(spark, small_dir).regular_games)).where("Season >= 2024")
    got = {(r["Season"], r["team"]): r for r in ratings.team_ratings(pairs).collect()}
    games = pairs.where("diff_a is not null").toPandas()
    for season, g in games.groupby("Season"):
        ids = sorted({*g["team_a"], *g["team_b"]})
        x = np.zeros((len(g), len(ids) + 1))
        x[np.arange(len(g)), [ids.index(t) for t in g["team_a"]]] = 1
        x[np.arange(len(g)), [ids.index(t) for t in g["team_b"]]] = -1
        x[:, -1] = g["is_home_a"] - g["is_home_b"]
        want = np.linalg.solve(x.T @ x + np.eye(len(ids) + 1), x.T @ g["diff_a"].to_numpy(float))
        for team, rating in zip(ids, want):
            row = got.pop((season, team))
            assert abs(row["rating"] - rating) < 1e-3 and abs(row["home_edge"] - want[-1]) < 1e-3
            assert row["games"] == ((g["team_a"] == team) | (g["team_b"] == team)).sum()
    assert not got


def test_ratings_do_not_depend_on_chunks_and_blocks(spark, small_dir):
    pairs = canonical_pairs(clean_games(Inputs(spark, small_dir).regular_games)).where("Season >= 2025")
    whole = {(r["Season"], r["team"]): r for r in ratings.team_ratings(pairs).collect()}
    parts = ratings.team_ratings(pairs, chunk_teams=15, block_pairs=20).collect()
    assert len(parts) == len(whole)
    for r in parts:
        other = whole[r["Season"], r["team"]]
        assert r["games"] == other["games"]
        assert abs(r["rating"] - other["rating"]) < 1e-3 and abs(r["home_edge"] - other["home_edge"]) < 1e-3


def test_ratings_refuse_margins_that_are_not_finite(spark):
    pairs = spark.createDataFrame([(2001, 1, 2, float("nan"), 1, 0), (2001, 2, 3, 4.0, 0, 1)],
                                  "Season int, team_a int, team_b int, diff_a double, is_home_a int, is_home_b int")
    with pytest.raises(ValueError, match="finite"):
        ratings.team_ratings(pairs)


def test_ratings_without_games(spark, small_dir):
    pairs = tables.canonical_pairs(spark, small_dir).where("false")
    assert ratings.team_ratings(pairs).collect() == []


def _message(game, revision, status="final", winner=1, score=70, arrived="2024-01-01"):
    return (game, revision, status, 2024, 10, winner, score, 3, 60, "H", 0, arrived)


def _messages(spark, rows):
    names = RESULTS_FEED_SCHEMA.fieldNames()
    schema = RESULTS_FEED_SCHEMA.simpleString()[len("struct<"):-1].replace("arrived_at:timestamp_ntz", "arrived_at:string")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz")).select(*names)


def test_official_results_stream(spark, tmp_path):
    """Made-up messages: a late old revision, a void game, a dispute, and everything sent twice."""
    feed = str(tmp_path / "feed")
    days = [
        [_message(1, 2, winner=2), _message(2, 1), _message(3, 1), _message(4, 1)],
        [_message(1, 1), _message(2, 2, "void", score=None), _message(3, 1, score=71), _message(4, 1, arrived="2024-02-01")],
    ]

    def run():
        source = spark.readStream.schema(RESULTS_FEED_SCHEMA).parquet(feed)
        stream_official_results(source, str(tmp_path / "store"), str(tmp_path / "checkpoint")).awaitTermination()
        current = publish_official_games(spark, str(tmp_path / "store"))
        stats = season_stats(stack_sides(canonical_pairs(official.official_games(current))))
        return {r["team"]: r["count_games"] for r in stats.collect()}

    _messages(spark, days[0]).write.mode("append").parquet(feed)
    assert run() == {2: 1, 1: 3, 3: 4}
    _messages(spark, days[1]).write.mode("append").parquet(feed)
    assert run() == {2: 1, 1: 1, 3: 2}
    _messages(spark, days[0] + days[1]).write.mode("append").parquet(feed)
    assert run() == {2: 1, 1: 1, 3: 2}
