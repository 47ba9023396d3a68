"""Labelled and requested pairs: tournament labels enriched with both sides' features.

Each enrichment is a left join on a key that is unique on the right side
(seed numbers per (Season, TeamID), statistics per (Season, team), teams per
TeamID), so no join can add or lose a row.  The planner chooses broadcast or
sort-merge per join from measured sizes; the statistics side arrives already
hash-partitioned by (Season, team) from its aggregation, so a sort-merge join
only has to move the much smaller pair table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import matchup_id
from courtside.operators.games import STAT_COLUMNS, canonical_pairs, clean_tourney_games

TEAM_COLUMNS = ["TeamName", "FirstD1Season", "LastD1Season"]

LABEL_COLUMNS = ["ID", "Season", "DayNum", "team_a", "team_b", "score_a", "score_b", "result"]
SEED_COLUMNS = ["team_a_seed", "team_b_seed", "team_a_seed_num", "team_b_seed_num"]


def stat_columns(side: str) -> list[str]:
    return [f"{c}_{side}" for c in STAT_COLUMNS]


def tourney_labels(tourney_games: DataFrame) -> DataFrame:
    """Tournament games as neutral pairs with the matchup id and the 0/1 label.

    ``result`` is 1 when the lower-id team won.  Pairs that met twice in one
    season are left out because their id would be ambiguous.
    """
    pairs = canonical_pairs(clean_tourney_games(tourney_games))
    return pairs.select(
        matchup_id("Season", "team_a", "team_b").alias("ID"),
        "Season", "DayNum", "team_a", "team_b", "score_a", "score_b",
        F.col("win_team_is_low_id").cast("int").alias("result"),
    )


def attach_seeds(pairs: DataFrame, seed_nums: DataFrame, sides: str = "ab") -> DataFrame:
    """Left-join each side's seed and seed number on (Season, team)."""
    out = pairs
    for side in sides:
        s = seed_nums.select(
            "Season",
            F.col("TeamID").alias(f"team_{side}"),
            F.col("Seed").alias(f"team_{side}_seed"),
            F.col("seed_num").alias(f"team_{side}_seed_num"),
        )
        out = out.join(s, ["Season", f"team_{side}"], "left")
    return out


def attach_stats(pairs: DataFrame, stats: DataFrame, sides: str = "ab") -> DataFrame:
    """Left-join each side's ten season statistics, suffixed ``_a`` and ``_b``."""
    out = pairs
    for side in sides:
        s = stats.select(
            "Season",
            F.col("team").alias(f"team_{side}"),
            *[F.col(c).alias(f"{c}_{side}") for c in STAT_COLUMNS],
        )
        out = out.join(s, ["Season", f"team_{side}"], "left")
    return out


def attach_form(pairs: DataFrame, seed_nums: DataFrame, stats: DataFrame) -> DataFrame:
    """Seeds and season statistics of both sides; the pairs move once per side, as both share its key."""
    for side in "ab":
        pairs = attach_stats(attach_seeds(pairs, seed_nums, side), stats, side)
    return pairs


def attach_teams(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Left-join each side's team attributes, suffixed ``_a`` and ``_b``."""
    out = pairs
    for side in ("a", "b"):
        t = teams.select(
            F.col("TeamID").alias(f"team_{side}"),
            *[F.col(c).alias(f"{c}_{side}") for c in TEAM_COLUMNS],
        )
        out = out.join(t, f"team_{side}", "left")
    return out


def labelled_pairs(labels: DataFrame, seed_nums: DataFrame, stats: DataFrame) -> DataFrame:
    """One labelled feature row per tournament label: seeds and season form of both sides."""
    enriched = attach_form(labels, seed_nums, stats)
    return enriched.select(*LABEL_COLUMNS, *SEED_COLUMNS, *stat_columns("a"), *stat_columns("b"))


def requested_pairs(parsed: DataFrame, seed_nums: DataFrame, stats: DataFrame,
                    teams: DataFrame) -> DataFrame:
    """The same features for every parsed request, plus both teams' attributes; no label."""
    enriched = attach_form(attach_teams(parsed, teams), seed_nums, stats)  # the wide statistics last
    return enriched.select(
        "ID", "Season", "team_a", "team_b", *SEED_COLUMNS, *stat_columns("a"), *stat_columns("b"),
        *[f"{c}_a" for c in TEAM_COLUMNS], *[f"{c}_b" for c in TEAM_COLUMNS],
    )


def holdout_pairs(labelled: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Labelled pairs whose id is not requested: the pool for training and validation.

    An anti join, never a collected id list, so the request table may be any size.
    """
    return labelled.join(parsed_requests.select("ID"), "ID", "left_anti")


def requested_labelled(labelled: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Labelled pairs whose id is requested: held out so they cannot leak into training."""
    return labelled.join(parsed_requests.select("ID"), "ID", "left_semi")


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise when a key occurs twice; run as its own action so it cannot be pruned."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(3).collect()
    if dup:
        raise ValueError(f"{what}: key {keys} repeats, e.g. {dup[0].asDict()}")


TOURNEY_LABELS_SQL = """
WITH g AS (
  SELECT DISTINCT * FROM tourney_games
  WHERE Season IS NOT NULL AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL
    AND WTeamID <> LTeamID),
u AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY Season, least(WTeamID, LTeamID),
                                          greatest(WTeamID, LTeamID)) AS n_pair
    FROM g) WHERE n_pair = 1)
SELECT CAST(Season AS VARCHAR) || '_' || CAST(least(WTeamID, LTeamID) AS VARCHAR) || '_'
         || CAST(greatest(WTeamID, LTeamID) AS VARCHAR) AS ID,
  Season, DayNum, least(WTeamID, LTeamID) AS team_a, greatest(WTeamID, LTeamID) AS team_b,
  CASE WHEN WTeamID < LTeamID THEN WScore ELSE LScore END AS score_a,
  CASE WHEN WTeamID < LTeamID THEN LScore ELSE WScore END AS score_b,
  CAST(WTeamID < LTeamID AS INTEGER) AS result
FROM u
"""
