"""Official results: the current version of every game, and where deliveries disagree with it.

The league sends messages about games, each with a revision number.  They may
be repeated, overtake each other, or contradict one another.  A game's
standing is its greatest revision, and combining standings is the same in any
order and any number of times, so batches can be reduced apart and merged later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import CANONICAL_PAIRS_SQL, canonical_pairs, clean_games, valid_game

RESULT_COLUMNS = ["status", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"]
PAIR_KEY = ["Season", "DayNum", "team_a", "team_b"]


def standings(messages: DataFrame) -> DataFrame:
    """Messages as ``game_id, revision, version, disputed``, the form that ``merged`` combines."""
    return messages.select("game_id", "revision", F.struct(*RESULT_COLUMNS).alias("version"),
                           F.lit(False).alias("disputed"))


def merged(rows: DataFrame) -> DataFrame:
    """One standing per game: its greatest revision, disputed if that came with different contents."""
    newest_first = F.coalesce(-F.col("revision").cast("long"), F.lit(2**62))
    ends = rows.groupBy("game_id").agg(
        F.max(F.struct("revision", "version")).alias("high"),
        F.min(F.struct(newest_first.alias("place"), "version")).alias("low"),
        F.max(F.struct("revision", "disputed")).alias("known"))
    differs = ~F.col("low.version").eqNullSafe(F.col("high.version"))
    return ends.select("game_id", "high.*", (F.col("known.disputed") | differs).alias("disputed"))


def official_games(current: DataFrame) -> DataFrame:
    """The games that count, in the columns of a game table: undisputed, not void, two different teams."""
    counts = ~F.col("disputed") & ~F.col("version.status").eqNullSafe("void")
    return (current.where(counts).select("version.*").where(valid_game())
            .withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")))


def result_differences(regular_games: DataFrame, messages: DataFrame) -> DataFrame:
    """Pairings whose delivered games differ from the official ones, with counts of both.

    Covers the seasons of the official feed.  Games match one to one by both
    scores; a game delivered twice shows as one delivered game too many.
    """
    seasons = F.broadcast(messages.select("Season").distinct())  # a few; games are not gathered by season
    delivered = canonical_pairs(clean_games(regular_games.join(seasons, "Season", "left_semi")))
    official = canonical_pairs(official_games(merged(standings(messages))))
    both = (delivered.select(*PAIR_KEY, "score_a", "score_b", F.lit(1).alias("d"), F.lit(0).alias("o"))
            .unionByName(official.select(*PAIR_KEY, "score_a", "score_b", F.lit(0).alias("d"), F.lit(1).alias("o"))))
    by_score = both.groupBy(*PAIR_KEY, "score_a", "score_b").agg(F.sum("d").alias("d"), F.sum("o").alias("o"))
    return (by_score.groupBy(*PAIR_KEY).agg(
        F.sum("d").alias("n_delivered"), F.sum("o").alias("n_official"),
        F.sum(F.least("d", "o")).alias("n_matched"))
        .where("n_matched < greatest(n_delivered, n_official)"))


_CURRENT_SQL = """
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY game_id) AS n_versions FROM (
    SELECT DISTINCT * EXCLUDE (arrived_at) FROM results_feed f
    WHERE revision = (SELECT max(revision) FROM results_feed m WHERE m.game_id = f.game_id)))
WHERE n_versions = 1 AND status IS DISTINCT FROM 'void' AND WTeamID <> LTeamID AND Season IS NOT NULL
"""

# The statements for games, over the official games instead of the delivered ones.
OFFICIAL_PAIRS_SQL = CANONICAL_PAIRS_SQL.replace(
    "SELECT DISTINCT * FROM regular_games",
    f"SELECT *, CAST(NULL AS TIMESTAMP) AS ingested_at FROM ({_CURRENT_SQL})")
OFFICIAL_STATS_SQL = OFFICIAL_PAIRS_SQL + "SELECT * FROM stats"

RESULT_DIFFERENCES_SQL = f"""
WITH dp AS ({CANONICAL_PAIRS_SQL} SELECT * FROM p WHERE Season IN (SELECT Season FROM results_feed)),
op AS ({OFFICIAL_PAIRS_SQL} SELECT * FROM p),
b AS (
  SELECT Season, DayNum, team_a, team_b, score_a, score_b, sum(d) AS d, sum(o) AS o
  FROM (SELECT *, 1 AS d, 0 AS o FROM dp UNION ALL SELECT *, 0, 1 FROM op) GROUP BY ALL)
SELECT Season, DayNum, team_a, team_b, CAST(sum(d) AS BIGINT) AS n_delivered,
  CAST(sum(o) AS BIGINT) AS n_official, CAST(sum(least(d, o)) AS BIGINT) AS n_matched
FROM b GROUP BY ALL HAVING sum(least(d, o)) < greatest(sum(d), sum(o))
"""
