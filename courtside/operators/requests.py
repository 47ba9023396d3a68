"""Requested pairings: parsing matchup ids and reporting malformed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import id_part, is_valid_id, trim_id


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct valid trimmed id: (ID, Season, team_a, team_b).

    Ids are trimmed of surrounding white space first; extra '_' parts are
    ignored and the pair is not reordered.  Invalid ids give no row.
    """
    trimmed = requests.select(trim_id("ID").alias("ID")).where(is_valid_id("ID")).distinct()
    parsed = trimmed.select(
        "ID",
        id_part("ID", 0, "int").alias("Season"),
        id_part("ID", 1, "bigint").alias("team_a"),
        id_part("ID", 2, "bigint").alias("team_b"),
    )
    return parsed.where(F.col("Season").isNotNull() & F.col("team_a").isNotNull()
                        & F.col("team_b").isNotNull())


def request_problems(requests: DataFrame, seeds: DataFrame) -> DataFrame:
    """Raw request ids that are padded, malformed, extended, reversed, repeated or unseeded.

    One row per rule and distinct raw id, with ``n_rows`` its occurrences.
    'unseeded' means team_a or team_b has no seed row for that season.
    """
    counted = requests.groupBy("ID").agg(F.count(F.lit(1)).alias("n_rows"))
    t = trim_id("ID")
    parsed = counted.select(
        "ID", "n_rows",
        (F.col("ID") != t).alias("_padded"),
        is_valid_id(t).alias("_valid"),
        (F.size(F.split(t, "_")) > 3).alias("_extra"),
        id_part(t, 0, "int").alias("_season"),
        id_part(t, 1, "bigint").alias("_a"),
        id_part(t, 2, "bigint").alias("_b"),
    )
    keys = seeds.where(F.col("Season").isNotNull() & F.col("TeamID").isNotNull()) \
        .select("Season", "TeamID").distinct()
    def side(c: str, tag: str) -> DataFrame:
        return keys.select(F.col("Season").alias("_season"), F.col("TeamID").alias(c),
                           F.lit(True).alias(tag))

    joined = parsed.join(side("_a", "_seeded_a"), ["_season", "_a"], "left") \
                   .join(side("_b", "_seeded_b"), ["_season", "_b"], "left")
    valid = F.col("_valid")
    rules = F.array_compact(F.array(
        F.when(F.col("_padded"), F.lit("padded")),
        F.when(~valid, F.lit("malformed")),
        F.when(valid & F.col("_extra"), F.lit("extra_parts")),
        F.when(valid & (F.col("_a") >= F.col("_b")), F.lit("order")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
        F.when(valid & (F.col("_seeded_a").isNull() | F.col("_seeded_b").isNull()), F.lit("unseeded")),
    ))
    return joined.select(F.explode(rules).alias("rule"), "ID", "n_rows")


_TRIM_SQL = "trim(ID, ' ' || chr(9) || chr(13) || chr(10))"
_VALID_SQL = "regexp_full_match({t}, '(?s)[0-9]+_[0-9]+_[0-9]+(_.*)?')"

PARSE_REQUESTS_SQL = f"""
WITH t AS (SELECT DISTINCT {_TRIM_SQL} AS ID FROM requests)
SELECT ID,
  CAST(split_part(ID, '_', 1) AS INTEGER) AS Season,
  CAST(split_part(ID, '_', 2) AS BIGINT) AS team_a,
  CAST(split_part(ID, '_', 3) AS BIGINT) AS team_b
FROM t WHERE {_VALID_SQL.format(t='ID')}
"""

VALIDATE_REQUESTS_SQL = f"""
WITH c AS (SELECT ID, count(*) AS n_rows FROM requests GROUP BY ID),
p AS (
  SELECT ID, n_rows, {_TRIM_SQL} AS t FROM c),
q AS (
  SELECT *, {_VALID_SQL.format(t='t')} AS valid,
    len(string_split(t, '_')) > 3 AS extra,
    TRY_CAST(split_part(t, '_', 1) AS INTEGER) AS s,
    TRY_CAST(split_part(t, '_', 2) AS BIGINT) AS a,
    TRY_CAST(split_part(t, '_', 3) AS BIGINT) AS b
  FROM p),
k AS (SELECT DISTINCT Season, TeamID FROM seeds WHERE Season IS NOT NULL AND TeamID IS NOT NULL),
j AS (
  SELECT q.*, ka.TeamID IS NOT NULL AS sa, kb.TeamID IS NOT NULL AS sb
  FROM q LEFT JOIN k ka ON ka.Season = q.s AND ka.TeamID = q.a
         LEFT JOIN k kb ON kb.Season = q.s AND kb.TeamID = q.b)
SELECT 'padded' AS rule, ID, n_rows FROM j WHERE ID <> t
UNION ALL SELECT 'malformed', ID, n_rows FROM j WHERE NOT valid
UNION ALL SELECT 'extra_parts', ID, n_rows FROM j WHERE valid AND extra
UNION ALL SELECT 'order', ID, n_rows FROM j WHERE valid AND a >= b
UNION ALL SELECT 'repeated', ID, n_rows FROM j WHERE n_rows > 1
UNION ALL SELECT 'unseeded', ID, n_rows FROM j WHERE valid AND (NOT sa OR NOT sb)
"""
