"""Game tables: data rules, cleaning, neutral pairs, per-team rows and season form.

A game row is *valid* when ``Season``, ``WTeamID`` and ``LTeamID`` are all
present and the two teams differ.  Exact repeats (a delivery loaded twice)
count once.  Everything downstream - season statistics, labels, streams and
merges - works on the distinct valid rows this module produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import VENUE_CODES, home_flag, reverse_venue
from courtside.sources.tables import GAME_COLUMNS

# Rules a game row can break, in report order.
GAME_RULES = ("null_key", "self_play", "null_score", "score_order", "bad_venue", "repeated")
# Rules that make a row unusable; these rows are set aside by the cleaners.
REJECT_RULES = ("null_key", "self_play")
# The extra tournament rule: a pair of teams meeting twice in one season.
PAIR_RULE = "repeated_pair"

STAT_COLUMNS = [
    "score_mean", "score_std", "score_min", "score_max",
    "diff_mean", "diff_std", "diff_min", "diff_max",
    "is_home_mean", "count_games",
]


def valid_game() -> Column:
    """Predicate of a usable game row: key present and two different teams."""
    return (
        F.col("Season").isNotNull()
        & F.col("WTeamID").isNotNull()
        & F.col("LTeamID").isNotNull()
        & (F.col("WTeamID") != F.col("LTeamID"))
    )


def _rule_flags(n_rows: Column) -> list[tuple[str, Column]]:
    w, l = F.col("WScore"), F.col("LScore")
    return [
        ("null_key", F.col("Season").isNull() | F.col("WTeamID").isNull() | F.col("LTeamID").isNull()),
        ("self_play", F.coalesce(F.col("WTeamID") == F.col("LTeamID"), F.lit(False))),
        ("null_score", w.isNull() | l.isNull()),
        ("score_order", F.coalesce(w <= l, F.lit(False))),
        ("bad_venue", F.col("WLoc").isNull() | ~F.col("WLoc").isin(*VENUE_CODES)),
        ("repeated", n_rows > 1),
    ]


def _explode_rules(df: DataFrame, flags: list[tuple[str, Column]]) -> DataFrame:
    rules = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in flags]))
    return df.select(F.explode(rules).alias("rule"), *GAME_COLUMNS, "n_rows")


def _pair_key(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_lo": F.least("WTeamID", "LTeamID"),
        "_hi": F.greatest("WTeamID", "LTeamID"),
    })


def count_rows(games: DataFrame) -> DataFrame:
    """Distinct game rows with ``n_rows``, how often each occurs (one shuffle)."""
    return games.groupBy(*GAME_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))


def game_violations(games: DataFrame, pair_rule: bool = False) -> DataFrame:
    """Every distinct game row that breaks a data rule, once per rule broken.

    ``pair_rule`` adds 'repeated_pair' for tournament games: a valid row whose
    season and unordered pair of teams is shared with another distinct valid
    row.  ``n_rows`` counts how often the row occurs in the input.
    """
    if not pair_rule:
        return _explode_rules(count_rows(games), _rule_flags(F.col("n_rows")))
    # Copies are counted first (partial and final aggregation, so a row
    # delivered very many times never gathers in one task); only the distinct
    # rows are then clustered by (Season, pair) for the pair count.
    counted = _pair_key(count_rows(games))
    pair = Window.partitionBy("Season", "_lo", "_hi")
    valid = valid_game()
    n_valid = F.sum(F.when(valid, 1).otherwise(0)).over(pair)
    counted = counted.withColumn("_pair_rows", n_valid)
    flags = _rule_flags(F.col("n_rows")) + [(PAIR_RULE, valid & (F.col("_pair_rows") > 1))]
    return _explode_rules(counted, flags)


def assert_no_violations(violations: DataFrame, rules: tuple[str, ...], what: str) -> None:
    """Strict mode: raise if ``violations`` holds any row under ``rules``."""
    bad = violations.where(F.col("rule").isin(*rules)).limit(5).collect()
    if bad:
        raise ValueError(f"{what}: rows break {sorted({r['rule'] for r in bad})}, e.g. {bad[0].asDict()}")


def clean_games(games: DataFrame) -> DataFrame:
    """Distinct valid game rows, unchanged: the table every statistic uses.

    Rows with missing scores, stray venue codes or a non-positive margin are
    kept as delivered; only rows without a usable key are set aside.
    """
    return games.where(valid_game()).select(*GAME_COLUMNS).distinct()


def clean_tourney_games(games: DataFrame) -> DataFrame:
    """Distinct valid tournament rows, without pairs that meet twice in a season.

    A repeated pair makes the matchup id ambiguous, so every distinct row of
    such a pair is left out.
    """
    # Deduplicate first (copies combine map-side), then cluster the distinct
    # rows by (Season, pair) for the ambiguity count.
    distinct = _pair_key(games.where(valid_game()).select(*GAME_COLUMNS).distinct())
    n_pair = F.count(F.lit(1)).over(Window.partitionBy("Season", "_lo", "_hi"))
    return distinct.withColumn("_n", n_pair).where(F.col("_n") == 1).select(*GAME_COLUMNS)


def quarantine(violations: DataFrame, rules: tuple[str, ...] = REJECT_RULES) -> DataFrame:
    """The rejected distinct rows with the rule that rejected them and their count."""
    return violations.where(F.col("rule").isin(*rules))


def rejected_games(games: DataFrame) -> DataFrame:
    """The quarantine of a regular-season table; only its unusable rows are counted."""
    return quarantine(game_violations(games.where(~valid_game())))


def canonical_pairs(games: DataFrame) -> DataFrame:
    """Winner/loser rows as neutral pairs: the lower id is ``team_a``.

    Scores follow their teams; ``diff_a`` is the signed margin of ``team_a``;
    ``loc_a`` is the winner's venue if ``team_a`` won, else its reverse; the
    home flags are 1 only for an exact 'H'.  Expects valid rows.
    """
    low_won = F.col("WTeamID") < F.col("LTeamID")
    score_a = F.when(low_won, F.col("WScore")).otherwise(F.col("LScore"))
    score_b = F.when(low_won, F.col("LScore")).otherwise(F.col("WScore"))
    loc_a = F.when(low_won, F.col("WLoc")).otherwise(reverse_venue("WLoc"))
    out = games.select(
        "Season", "DayNum",
        F.least("WTeamID", "LTeamID").alias("team_a"),
        F.greatest("WTeamID", "LTeamID").alias("team_b"),
        score_a.alias("score_a"),
        score_b.alias("score_b"),
        low_won.alias("win_team_is_low_id"),
        (score_a - score_b).alias("diff_a"),
        loc_a.alias("loc_a"),
        "NumOT", "ingested_at",
    )
    return out.select(
        "Season", "DayNum", "team_a", "team_b", "score_a", "score_b", "win_team_is_low_id",
        "diff_a", (-F.col("diff_a")).alias("diff_b"),
        "loc_a", reverse_venue("loc_a").alias("loc_b"),
        home_flag("loc_a").alias("is_home_a"), home_flag("loc_b").alias("is_home_b"),
        "NumOT", "ingested_at",
    )


def pair_law_violations(games: DataFrame) -> DataFrame:
    """Game rows whose neutral pair would break the pair laws.

    The laws: ``team_a < team_b`` and ``team_a + team_b = WTeamID + LTeamID``.
    A missing or repeated id breaks the first, so self-play and missing ids
    are caught here as well.
    """
    w, lo_ = F.col("WTeamID"), F.col("LTeamID")
    team_a, team_b = F.least(w, lo_), F.greatest(w, lo_)
    ok = F.coalesce(team_a < team_b, F.lit(False)) & \
        F.coalesce(team_a + team_b == w + lo_, F.lit(False))
    return games.where(~ok)


def stack_sides(pairs: DataFrame) -> DataFrame:
    """One row per team and game, duplicates kept: (Season, team, score, diff, is_home)."""
    def side(s: str) -> Column:
        return F.struct(
            F.col(f"team_{s}").alias("team"), F.col(f"score_{s}").alias("score"),
            F.col(f"diff_{s}").alias("diff"), F.col(f"is_home_{s}").alias("is_home"),
        )

    return pairs.select("Season", F.inline(F.array(side("a"), side("b"))))


def team_games(games: DataFrame) -> DataFrame:
    """Unpivot each distinct valid game into one row per participating team."""
    return stack_sides(canonical_pairs(clean_games(games)))


def season_stats(team_rows: DataFrame) -> DataFrame:
    """Season form per (Season, team) from per-team game rows.

    Means, sample deviations, minima and maxima of points and margins over
    non-null values, the share of home games over all games, and the number
    of games with a score.  The narrow rows move to their team and season, not
    partial aggregates: those are several times as wide, and on large tables
    few rows of a team lie in one task before.
    """
    return team_rows.repartition("Season", "team").groupBy("Season", "team").agg(
        F.avg("score").alias("score_mean"),
        F.stddev_samp("score").alias("score_std"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
        F.avg("diff").alias("diff_mean"),
        F.stddev_samp("diff").alias("diff_std"),
        F.min("diff").alias("diff_min"),
        F.max("diff").alias("diff_max"),
        F.avg("is_home").alias("is_home_mean"),
        F.count("score").alias("count_games"),
    )


def team_season_stats(games: DataFrame) -> DataFrame:
    """Regular-season form of every team in every season it played a valid game."""
    return season_stats(team_games(games))


# DuckDB text of the distinct valid games and their neutral pairs; each
# report below appends its own SELECT.
CANONICAL_PAIRS_SQL = """
WITH g AS (
  SELECT DISTINCT * FROM regular_games
  WHERE Season IS NOT NULL AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL
    AND WTeamID <> LTeamID),
p0 AS (
  SELECT Season, DayNum,
    least(WTeamID, LTeamID) AS team_a, greatest(WTeamID, LTeamID) AS team_b,
    CASE WHEN WTeamID < LTeamID THEN WScore ELSE LScore END AS score_a,
    CASE WHEN WTeamID < LTeamID THEN LScore ELSE WScore END AS score_b,
    WTeamID < LTeamID AS win_team_is_low_id,
    CASE WHEN WTeamID < LTeamID THEN WLoc
         ELSE CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END END AS loc_a,
    NumOT, ingested_at
  FROM g),
p AS (
  SELECT Season, DayNum, team_a, team_b, score_a, score_b, win_team_is_low_id,
    score_a - score_b AS diff_a, score_b - score_a AS diff_b, loc_a,
    CASE loc_a WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END AS loc_b,
    CASE WHEN loc_a = 'H' THEN 1 ELSE 0 END AS is_home_a,
    CASE WHEN loc_a = 'A' THEN 1 ELSE 0 END AS is_home_b,
    NumOT, ingested_at
  FROM p0),
tg AS (
  SELECT Season, team_a AS team, score_a AS score, diff_a AS diff, is_home_a AS is_home FROM p
  UNION ALL
  SELECT Season, team_b, score_b, diff_b, is_home_b FROM p),
stats AS (
  SELECT Season, team,
    avg(score) AS score_mean, stddev_samp(score) AS score_std,
    min(score) AS score_min, max(score) AS score_max,
    avg(diff) AS diff_mean, stddev_samp(diff) AS diff_std,
    min(diff) AS diff_min, max(diff) AS diff_max,
    avg(is_home) AS is_home_mean, count(score) AS count_games
  FROM tg GROUP BY Season, team)
"""

CANONICAL_PAIRS_REPORT_SQL = CANONICAL_PAIRS_SQL + "SELECT * FROM p"
TEAM_GAMES_SQL = CANONICAL_PAIRS_SQL + "SELECT * FROM tg"
TEAM_SEASON_STATS_SQL = CANONICAL_PAIRS_SQL + "SELECT * FROM stats"

_RULES_SQL = """
WITH c AS (
  SELECT Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT, ingested_at,
         count(*) AS n_rows
  FROM {table}
  GROUP BY ALL),
f AS (
  SELECT *,
    Season IS NULL OR WTeamID IS NULL OR LTeamID IS NULL AS r_null_key,
    coalesce(WTeamID = LTeamID, false) AS r_self_play,
    WScore IS NULL OR LScore IS NULL AS r_null_score,
    coalesce(WScore <= LScore, false) AS r_score_order,
    WLoc IS NULL OR WLoc NOT IN ('H', 'A', 'N') AS r_bad_venue,
    n_rows > 1 AS r_repeated,
    {pair} AS r_repeated_pair
  FROM c)
SELECT rule, Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT, ingested_at, n_rows
FROM f, (VALUES ('null_key'), ('self_play'), ('null_score'), ('score_order'), ('bad_venue'),
                ('repeated'), ('repeated_pair')) r(rule)
WHERE (rule = 'null_key' AND r_null_key) OR (rule = 'self_play' AND r_self_play)
   OR (rule = 'null_score' AND r_null_score) OR (rule = 'score_order' AND r_score_order)
   OR (rule = 'bad_venue' AND r_bad_venue) OR (rule = 'repeated' AND r_repeated)
   OR (rule = 'repeated_pair' AND r_repeated_pair)
"""

_VALID_SQL = ("(Season IS NOT NULL AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL "
              "AND WTeamID <> LTeamID)")

VALIDATE_REGULAR_GAMES_SQL = _RULES_SQL.format(table="regular_games", pair="false")
VALIDATE_TOURNEY_GAMES_SQL = _RULES_SQL.format(
    table="tourney_games",
    pair=(f"{_VALID_SQL} AND count(*) FILTER (WHERE {_VALID_SQL}) OVER ("
          "PARTITION BY Season, least(WTeamID, LTeamID), greatest(WTeamID, LTeamID)) > 1"),
)

CLEAN_REGULAR_GAMES_SQL = f"SELECT DISTINCT * FROM regular_games WHERE {_VALID_SQL}"

CLEAN_TOURNEY_GAMES_SQL = f"""
SELECT Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT, ingested_at
FROM (
  SELECT *, count(*) OVER (
      PARTITION BY Season, least(WTeamID, LTeamID), greatest(WTeamID, LTeamID)) AS n_pair
  FROM (SELECT DISTINCT * FROM tourney_games WHERE {_VALID_SQL}) d) t
WHERE n_pair = 1
"""
