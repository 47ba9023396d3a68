"""How often wide rows move: plans of the jobs that run on the largest tables."""

from __future__ import annotations

import re

from courtside.operators import games, official, pairs
from courtside.sources.tables import GAMES_SCHEMA, RESULTS_FEED_SCHEMA


def plan_of(df):
    """The physical plan, one operator a line."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_stats_move_rows_before_they_are_summed(spark):
    rows = games.stack_sides(games.canonical_pairs(spark.createDataFrame([], GAMES_SCHEMA)))
    plan = plan_of(games.season_stats(rows))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.index("partial_avg") < plan.index("Exchange hashpartitioning")  # printed from the last step down


def test_a_standing_takes_one_shuffle(spark):
    plan = plan_of(official.merged(official.standings(spark.createDataFrame([], RESULTS_FEED_SCHEMA))))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_games_are_not_gathered_by_season(spark):
    plan = plan_of(official.result_differences(spark.createDataFrame([], GAMES_SCHEMA),
                                               spark.createDataFrame([], RESULTS_FEED_SCHEMA)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pairs_move_once_per_side_for_seeds_and_statistics(spark):
    labels = spark.createDataFrame([], "ID string, Season int, DayNum int, team_a long, team_b long, score_a int, score_b int, result int")
    seed_nums = spark.createDataFrame([], "Season int, TeamID long, Seed string, seed_num int")
    stats = games.team_season_stats(spark.createDataFrame([], GAMES_SCHEMA))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(pairs.labelled_pairs(labels, seed_nums, stats))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"Exchange hashpartitioning\(Season#\d+, team_[ab]#\d+L, \d+\), ENSURE_REQUIREMENTS", plan)
    assert len(moved) == 4  # for each side the pairs and the seeds; statistics lie by season and team
