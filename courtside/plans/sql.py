"""Reference SQL (DuckDB dialect) composed from the operators' own SQL texts.

These texts state what the jobs return, over views named like the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from courtside.operators.games import CANONICAL_PAIRS_SQL, STAT_COLUMNS, TEAM_SEASON_STATS_SQL
from courtside.operators.pairs import TOURNEY_LABELS_SQL
from courtside.operators.requests import PARSE_REQUESTS_SQL
from courtside.operators.seeds import SEED_NUMBERS_SQL


def with_ctes(tail: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... tail``."""
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {body}\n{tail}"


def _side_sql(base: str) -> tuple[str, str]:
    cols = [
        "sa.Seed AS team_a_seed", "sb.Seed AS team_b_seed",
        "sa.seed_num AS team_a_seed_num", "sb.seed_num AS team_b_seed_num",
        *[f"xa.{c} AS {c}_a" for c in STAT_COLUMNS],
        *[f"xb.{c} AS {c}_b" for c in STAT_COLUMNS],
    ]
    joins = f"""
FROM {base}
LEFT JOIN sn sa ON sa.Season = {base}.Season AND sa.TeamID = {base}.team_a
LEFT JOIN sn sb ON sb.Season = {base}.Season AND sb.TeamID = {base}.team_b
LEFT JOIN stats xa ON xa.Season = {base}.Season AND xa.team = {base}.team_a
LEFT JOIN stats xb ON xb.Season = {base}.Season AND xb.team = {base}.team_b"""
    return ", ".join(cols), joins


def _labelled_body() -> str:
    cols, joins = _side_sql("lab")
    return (f"SELECT lab.ID, lab.Season, lab.DayNum, lab.team_a, lab.team_b, lab.score_a, "
            f"lab.score_b, lab.result, {cols} {joins}")


def _requested_body() -> str:
    cols, joins = _side_sql("rq")
    team_cols = ", ".join(
        [f"ta.{c} AS {c}_a" for c in ("TeamName", "FirstD1Season", "LastD1Season")]
        + [f"tb.{c} AS {c}_b" for c in ("TeamName", "FirstD1Season", "LastD1Season")])
    return (f"SELECT rq.ID, rq.Season, rq.team_a, rq.team_b, {cols}, {team_cols} {joins}\n"
            "LEFT JOIN teams ta ON ta.TeamID = rq.team_a\n"
            "LEFT JOIN teams tb ON tb.TeamID = rq.team_b")


FEATURE_CTES = {
    "stats": TEAM_SEASON_STATS_SQL,
    "sn": SEED_NUMBERS_SQL,
    "lab": TOURNEY_LABELS_SQL,
}


def labelled_ctes() -> dict[str, str]:
    """CTEs ending in ``lp``, the labelled feature table."""
    return {**FEATURE_CTES, "lp": _labelled_body()}


def requested_ctes() -> dict[str, str]:
    """CTEs ending in ``rp``, the requested feature table (with ``rq``, the parsed requests)."""
    return {**FEATURE_CTES, "rq": PARSE_REQUESTS_SQL, "rp": _requested_body()}


LABELLED_PAIRS_SQL = with_ctes("SELECT * FROM lp", **labelled_ctes())
REQUESTED_PAIRS_SQL = with_ctes("SELECT * FROM rp", **requested_ctes())
HOLDOUT_PAIRS_SQL = with_ctes(
    "SELECT ID, Season, team_a, team_b, result FROM lp WHERE ID NOT IN (SELECT ID FROM rq)",
    **labelled_ctes(), rq=PARSE_REQUESTS_SQL)

REQUESTED_HEAD_TO_HEAD_SQL = with_ctes(
    "SELECT rq.ID, rq.Season, rq.team_a, rq.team_b, coalesce(m.meetings, 0) AS meetings, "
    "coalesce(CASE WHEN rq.team_a <= rq.team_b THEN m.team_a_wins ELSE m.meetings - m.team_a_wins END, 0) "
    "AS team_a_wins FROM rq LEFT JOIN m ON m.Season = rq.Season "
    "AND m.team_a = least(rq.team_a, rq.team_b) AND m.team_b = greatest(rq.team_a, rq.team_b)",
    rq=PARSE_REQUESTS_SQL,
    m=CANONICAL_PAIRS_SQL + " SELECT Season, team_a, team_b, count(*) AS meetings, "
    "count(*) FILTER (WHERE win_team_is_low_id) AS team_a_wins FROM p GROUP BY ALL")
