"""Analytical reports over the labelled table and the game history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import (
    CANONICAL_PAIRS_REPORT_SQL,
    TEAM_SEASON_STATS_SQL,
    canonical_pairs,
    clean_games,
    season_stats,
    stack_sides,
)


def seed_matchup_rates(labelled: DataFrame) -> DataFrame:
    """How often the better (lower) seed line wins, per pairing of seed lines."""
    a, b = F.col("team_a_seed_num"), F.col("team_b_seed_num")
    seeded = labelled.where(a.isNotNull() & b.isNotNull())
    low_won = ((a < b) & (F.col("result") == 1)) | ((b < a) & (F.col("result") == 0))
    agg = seeded.groupBy(F.least(a, b).alias("low_seed"), F.greatest(a, b).alias("high_seed")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(low_won).alias("_wins"),
    )
    wins = F.when(F.col("low_seed") != F.col("high_seed"), F.col("_wins"))
    return agg.select(
        "low_seed", "high_seed", "games", wins.alias("low_seed_wins"),
        (wins / F.col("games")).alias("low_seed_win_rate"),
    )


def point_in_time_stats(regular_games: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Team-season statistics as they stood at load time ``as_of``.

    Only rows delivered before ``as_of`` count; the filter sits on the scan,
    so Parquet row groups wholly after the cut are skipped.
    """
    return season_stats(stack_sides(canonical_pairs(
        clean_games(regular_games.where(F.col("ingested_at") < F.lit(as_of))))))


def late_row_impact(regular_games: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Team-season statistics restated by rows delivered at or after ``cutoff``.

    Before and after values come from one aggregation with conditional
    aggregates, so the history is scanned and shuffled once.  Exact repeats
    share their delivery time, so a late distinct row has no earlier copy.
    """
    pairs = canonical_pairs(clean_games(regular_games))
    late = F.col("ingested_at") >= F.lit(cutoff)
    rows = pairs.withColumn("_late", late)
    side = F.inline(F.array(
        F.struct(F.col("team_a").alias("team"), F.col("score_a").alias("score"),
                 F.col("diff_a").alias("diff")),
        F.struct(F.col("team_b").alias("team"), F.col("score_b").alias("score"),
                 F.col("diff_b").alias("diff")),
    ))
    stacked = rows.select("Season", "_late", side)
    early = ~F.col("_late")
    agg = stacked.groupBy("Season", "team").agg(
        F.count_if(early).alias("_games_before"),
        F.max(F.col("_late").cast("int")).alias("_any_late"),
        F.count(F.when(early, F.col("score"))).alias("_count_before"),
        F.count("score").alias("count_games_after"),
        F.avg(F.when(early, F.col("score"))).alias("score_mean_before"),
        F.avg("score").alias("score_mean_after"),
        F.avg(F.when(early, F.col("diff"))).alias("diff_mean_before"),
        F.avg("diff").alias("diff_mean_after"),
    )
    has_before = F.col("_games_before") > 0
    return agg.where(F.col("_any_late") == 1).select(
        "Season", "team",
        F.when(has_before, F.col("_count_before")).alias("count_games_before"),
        "count_games_after",
        "score_mean_before", "score_mean_after", "diff_mean_before", "diff_mean_after",
    )


SEED_MATCHUP_RATES_TAIL_SQL = """
SELECT least(team_a_seed_num, team_b_seed_num) AS low_seed,
  greatest(team_a_seed_num, team_b_seed_num) AS high_seed,
  count(*) AS games,
  CASE WHEN least(team_a_seed_num, team_b_seed_num) <> greatest(team_a_seed_num, team_b_seed_num)
    THEN count(*) FILTER (WHERE (team_a_seed_num < team_b_seed_num AND result = 1)
                            OR (team_b_seed_num < team_a_seed_num AND result = 0)) END AS low_seed_wins,
  CASE WHEN least(team_a_seed_num, team_b_seed_num) <> greatest(team_a_seed_num, team_b_seed_num)
    THEN (count(*) FILTER (WHERE (team_a_seed_num < team_b_seed_num AND result = 1)
                             OR (team_b_seed_num < team_a_seed_num AND result = 0)))::DOUBLE
         / count(*) END AS low_seed_win_rate
FROM lp
WHERE team_a_seed_num IS NOT NULL AND team_b_seed_num IS NOT NULL
GROUP BY 1, 2
"""


def point_in_time_stats_sql(cutoff: str = "2026-04-01 00:00:00") -> str:
    """DuckDB text of ``point_in_time_stats`` at a literal cutoff."""
    return TEAM_SEASON_STATS_SQL.replace(
        "SELECT DISTINCT * FROM regular_games",
        f"SELECT DISTINCT * FROM (SELECT * FROM regular_games "
        f"WHERE ingested_at < TIMESTAMP '{cutoff}') regular_games", 1)


def late_row_impact_sql(cutoff: str = "2026-04-01 00:00:00") -> str:
    """DuckDB text of ``late_row_impact`` at a literal cutoff."""
    return f"""
WITH aft AS ({TEAM_SEASON_STATS_SQL}),
bef AS ({point_in_time_stats_sql(cutoff)}),
cp AS ({CANONICAL_PAIRS_REPORT_SQL}),
lk AS (
  SELECT Season, team_a AS team FROM cp WHERE ingested_at >= TIMESTAMP '{cutoff}'
  UNION SELECT Season, team_b FROM cp WHERE ingested_at >= TIMESTAMP '{cutoff}')
SELECT lk.Season, lk.team,
  bef.count_games AS count_games_before, aft.count_games AS count_games_after,
  bef.score_mean AS score_mean_before, aft.score_mean AS score_mean_after,
  bef.diff_mean AS diff_mean_before, aft.diff_mean AS diff_mean_after
FROM lk JOIN aft ON aft.Season = lk.Season AND aft.team = lk.team
LEFT JOIN bef ON bef.Season = lk.Season AND bef.team = lk.team
"""


POINT_IN_TIME_STATS_SQL = point_in_time_stats_sql()
LATE_ROW_IMPACT_SQL = late_row_impact_sql()


# The last regular-season day number of the delivered calendar, and the window of
# recent form: games on the final RECENT_DAYS days of the regular season.
LAST_REGULAR_DAY = 132
RECENT_DAYS = 30


def recent_form_stats(regular_games: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Team-season statistics over the last ``days`` days of the regular season only.

    The day filter reaches the Parquet scan, so earlier row groups are skipped.
    """
    recent = regular_games.where(F.col("DayNum") > F.lit(LAST_REGULAR_DAY - days))
    return season_stats(stack_sides(canonical_pairs(clean_games(recent))))


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability of win probabilities: per probability bin, games, mean forecast and win share.

    Bins are equal-width on [0, 1]; a probability of exactly 1 falls in the top bin.
    """
    b = F.least(F.floor(F.col("pred") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pred").alias("mean_pred"),
        F.avg(F.col("result").cast("double")).alias("win_share"),
    ).select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
             ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
             "games", "mean_pred", "win_share")


def head_to_head(pairs_of_interest: DataFrame, regular_games: DataFrame) -> DataFrame:
    """Each pairing's regular-season meetings in the same season: games and team_a's wins.

    Meetings are counted per (Season, team_a, team_b) over the distinct valid
    games first, so the join only sees one row per pairing and season.  A pairing may name the
    higher id first; its wins are then those of that team.
    """
    meetings = canonical_pairs(clean_games(regular_games)).groupBy("Season", "team_a", "team_b") \
        .agg(F.count(F.lit(1)).alias("meetings"),
             F.count_if(F.col("win_team_is_low_id")).alias("team_a_wins"))
    k = pairs_of_interest.select("ID", "Season", "team_a", "team_b").alias("k")
    m = meetings.alias("m")
    won = F.when(F.col("k.team_a") <= F.col("k.team_b"), F.col("team_a_wins")) \
        .otherwise(F.col("meetings") - F.col("team_a_wins"))
    return k.join(m, (F.col("k.Season") == F.col("m.Season"))
                  & (F.least("k.team_a", "k.team_b") == F.col("m.team_a"))
                  & (F.greatest("k.team_a", "k.team_b") == F.col("m.team_b")), "left").select(
        "k.ID", "k.Season", "k.team_a", "k.team_b",
        F.coalesce("meetings", F.lit(0)).alias("meetings"),
        F.coalesce(won, F.lit(0)).alias("team_a_wins"))


RECENT_FORM_STATS_SQL = TEAM_SEASON_STATS_SQL.replace(
    "SELECT DISTINCT * FROM regular_games",
    f"SELECT DISTINCT * FROM (SELECT * FROM regular_games "
    f"WHERE DayNum > {LAST_REGULAR_DAY - RECENT_DAYS}) regular_games", 1)


def seed_line_upsets(labelled: DataFrame) -> DataFrame:
    """Tournament games won by the worse (higher) seed line, with the seed gap."""
    a, b = F.col("team_a_seed_num"), F.col("team_b_seed_num")
    a_won = F.col("result") == 1
    winner_seed = F.when(a_won, a).otherwise(b)
    loser_seed = F.when(a_won, b).otherwise(a)
    return labelled.where(a.isNotNull() & b.isNotNull() & (winner_seed > loser_seed)).select(
        "ID", "Season",
        F.when(a_won, F.col("team_a")).otherwise(F.col("team_b")).alias("winner"),
        F.when(a_won, F.col("team_b")).otherwise(F.col("team_a")).alias("loser"),
        winner_seed.alias("winner_seed_num"), loser_seed.alias("loser_seed_num"),
        (winner_seed - loser_seed).alias("seed_gap"),
    )


SEED_LINE_UPSETS_TAIL_SQL = """
SELECT ID, Season,
  CASE WHEN result = 1 THEN team_a ELSE team_b END AS winner,
  CASE WHEN result = 1 THEN team_b ELSE team_a END AS loser,
  CASE WHEN result = 1 THEN team_a_seed_num ELSE team_b_seed_num END AS winner_seed_num,
  CASE WHEN result = 1 THEN team_b_seed_num ELSE team_a_seed_num END AS loser_seed_num,
  abs(team_a_seed_num - team_b_seed_num) AS seed_gap
FROM lp
WHERE team_a_seed_num IS NOT NULL AND team_b_seed_num IS NOT NULL
  AND CASE WHEN result = 1 THEN team_a_seed_num > team_b_seed_num
           ELSE team_b_seed_num > team_a_seed_num END
"""
