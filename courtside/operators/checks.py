"""Data-quality checks that return a table of violations.

Each check is a DataFrame; a strict caller raises when it has rows.  Checks
run as their own actions, because an assertion column that nothing reads
would be pruned by the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import stored


def split_overlaps(train: DataFrame, validation: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Ids shared by both sets ('both_sets') or requested from either ('requested').

    An empty result proves the split disjoint and free of held-out matchups.
    """
    t = train.select("ID").distinct()
    v = validation.select("ID").distinct()
    both = t.join(v, "ID", "left_semi").select(F.lit("both_sets").alias("rule"), "ID")
    either = t.unionByName(v).distinct()
    requested = either.join(parsed_requests.select("ID"), "ID", "left_semi") \
        .select(F.lit("requested").alias("rule"), "ID")
    return both.unionByName(requested)


def _ids_by_season(games: DataFrame, source: str) -> DataFrame:
    # A row that names the same id on both sides counts once for it.
    ids = F.array_distinct(F.array_compact(F.array("WTeamID", "LTeamID")))
    return games.select("Season", F.explode(ids).alias("TeamID")) \
        .select(F.lit(source).alias("source"), "TeamID", "Season")


def team_reference_problems(teams: DataFrame, regular_games: DataFrame, tourney_games: DataFrame,
                            seeds: DataFrame) -> DataFrame:
    """Team ids that the teams table lacks, or that play outside their listed seasons.

    Uses are counted per (source, TeamID, Season) first - an aggregation that
    merges map-side, so a team in a large share of all games is cheap - and
    only the counted keys are joined with the teams table.
    """
    uses = (_ids_by_season(regular_games, "regular_games")
            .unionByName(_ids_by_season(tourney_games, "tourney_games"))
            .unionByName(seeds.where(F.col("TeamID").isNotNull())
                         .select(F.lit("seeds").alias("source"), "TeamID", "Season")))
    counted = uses.groupBy("source", "TeamID", "Season").agg(F.count(F.lit(1)).alias("n_rows"))
    known = teams.select("TeamID", "FirstD1Season", "LastD1Season", F.lit(True).alias("_known"))
    j = counted.join(known, "TeamID", "left")
    inside = F.col("Season").between(F.col("FirstD1Season"), F.col("LastD1Season"))
    rule = F.when(F.col("_known").isNull(), F.lit("unknown_team")) \
        .when(F.col("Season").isNull() | ~F.coalesce(inside, F.lit(False)), F.lit("outside_seasons"))
    return j.select(rule.alias("rule"), "source", "TeamID", "Season", "n_rows") \
        .where(F.col("rule").isNotNull())


def request_coverage(requested: DataFrame) -> DataFrame:
    """Per season: requests that lack seeds, season form or a known team, and complete ones."""
    missing_seed = F.col("team_a_seed_num").isNull() | F.col("team_b_seed_num").isNull()
    missing_stats = F.col("count_games_a").isNull() | F.col("count_games_b").isNull()
    unknown = F.col("TeamName_a").isNull() | F.col("TeamName_b").isNull()
    return requested.groupBy("Season").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(missing_seed).alias("n_missing_seed"),
        F.count_if(missing_stats).alias("n_missing_stats"),
        F.count_if(unknown).alias("n_unknown_team"),
        F.count_if(~(missing_seed | missing_stats | unknown)).alias("n_complete"),
    )


def assert_empty(df: DataFrame, what: str) -> None:
    """Raise when a violation table has rows."""
    bad = df.limit(3).collect()
    if bad:
        raise ValueError(f"{what}: {len(bad)}+ violations, e.g. {bad[0].asDict()}")


def enriched(rows: DataFrame, enrich: Callable[[DataFrame], DataFrame], what: str) -> DataFrame:
    """Store ``enrich(rows)``, which must keep the number of rows; raise if it does not.

    Counting ``rows`` reads no more than their number needs, so they are not
    stored for it.  An ``Observation`` would save that job, but a session that
    has observed one can no longer run the models fitted in it: they carry the
    session to the tasks, and its observations cannot travel.
    """
    out = stored(enrich(rows))
    before, after = rows.count(), out.count()
    if before != after:
        raise ValueError(f"{what}: {before} rows became {after}")
    return out


CHECK_TEAM_REFERENCES_SQL = """
WITH u AS (
  SELECT 'regular_games' AS source, WTeamID AS TeamID, Season FROM regular_games
  WHERE WTeamID IS NOT NULL
  UNION ALL SELECT 'regular_games', LTeamID, Season FROM regular_games
  WHERE LTeamID IS NOT NULL AND (WTeamID IS NULL OR WTeamID <> LTeamID)
  UNION ALL SELECT 'tourney_games', WTeamID, Season FROM tourney_games
  WHERE WTeamID IS NOT NULL
  UNION ALL SELECT 'tourney_games', LTeamID, Season FROM tourney_games
  WHERE LTeamID IS NOT NULL AND (WTeamID IS NULL OR WTeamID <> LTeamID)
  UNION ALL SELECT 'seeds', TeamID, Season FROM seeds WHERE TeamID IS NOT NULL),
c AS (SELECT source, TeamID, Season, count(*) AS n_rows FROM u GROUP BY ALL)
SELECT CASE WHEN t.TeamID IS NULL THEN 'unknown_team' ELSE 'outside_seasons' END AS rule,
  c.source, c.TeamID, c.Season, c.n_rows
FROM c LEFT JOIN teams t ON t.TeamID = c.TeamID
WHERE t.TeamID IS NULL OR c.Season IS NULL
   OR NOT (c.Season BETWEEN t.FirstD1Season AND t.LastD1Season)
"""

REQUEST_COVERAGE_TAIL_SQL = """
SELECT Season, count(*) AS n_requests,
  count(*) FILTER (WHERE team_a_seed_num IS NULL OR team_b_seed_num IS NULL) AS n_missing_seed,
  count(*) FILTER (WHERE count_games_a IS NULL OR count_games_b IS NULL) AS n_missing_stats,
  count(*) FILTER (WHERE TeamName_a IS NULL OR TeamName_b IS NULL) AS n_unknown_team,
  count(*) FILTER (WHERE NOT (team_a_seed_num IS NULL OR team_b_seed_num IS NULL
                              OR count_games_a IS NULL OR count_games_b IS NULL
                              OR TeamName_a IS NULL OR TeamName_b IS NULL)) AS n_complete
FROM rp GROUP BY Season
"""
