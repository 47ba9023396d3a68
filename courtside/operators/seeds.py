"""Tournament seeds: one seed per team and season, and the rows that would distort it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import seed_number


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """One row per (Season, TeamID) with its seed and seed line number.

    ``n_seeds`` counts the distinct non-null seed strings of the key.  The seed
    is kept only when it is unambiguous (``n_seeds = 1``); conflicting or
    missing seeds give null, so a later join never picks one at random.
    Repeated rows change nothing.
    """
    keyed = seeds.where(F.col("Season").isNotNull() & F.col("TeamID").isNotNull())
    agg = keyed.groupBy("Season", "TeamID").agg(
        F.count_distinct("Seed").alias("n_seeds"),
        F.min("Seed").alias("_seed"),
    )
    seed = F.when(F.col("n_seeds") == 1, F.col("_seed"))
    return agg.select(
        "Season", "TeamID", seed.alias("Seed"), seed_number(seed).alias("seed_num"), "n_seeds"
    )


def seed_problems(seeds: DataFrame) -> DataFrame:
    """Seed rows that would break or distort the seed join, one row per rule and key.

    Rules: 'conflict' (two or more distinct seed strings), 'repeated' (a row
    occurs more than once), 'no_number' (a null seed or one without a digit)
    and 'null_key' (Season or TeamID missing; one row per such distinct row).
    ``seeds`` lists the key's distinct non-null seeds in code-point order and
    ``n_rows`` counts its input rows.
    """
    # First level: distinct rows with their multiplicity; second level: keys.
    rows = seeds.groupBy("Season", "TeamID", "Seed").agg(F.count(F.lit(1)).alias("_n"))
    null_key = F.col("Season").isNull() | F.col("TeamID").isNull()
    no_number = F.col("Seed").isNull() | ~F.col("Seed").rlike("[0-9]")

    by_key = rows.where(~null_key).groupBy("Season", "TeamID").agg(
        F.sort_array(F.collect_list("Seed")).alias("seeds"),
        F.sum("_n").alias("n_rows"),
        F.max("_n").alias("_max_n"),
        F.max(no_number.cast("int")).alias("_no_number"),
    )
    rules = F.array_compact(F.array(
        F.when(F.size("seeds") >= 2, F.lit("conflict")),
        F.when(F.col("_max_n") > 1, F.lit("repeated")),
        F.when(F.col("_no_number") == 1, F.lit("no_number")),
    ))
    keyed = by_key.select(F.explode(rules).alias("rule"), "Season", "TeamID", "seeds", "n_rows")
    unkeyed = rows.where(null_key).select(
        F.lit("null_key").alias("rule"), "Season", "TeamID",
        F.when(F.col("Seed").isNull(), F.array().cast("array<string>"))
         .otherwise(F.array("Seed")).alias("seeds"),
        F.col("_n").alias("n_rows"),
    )
    return keyed.unionByName(unkeyed)


def assert_clean_seeds(problems: DataFrame) -> None:
    """Strict mode: raise if any seed problem exists."""
    bad = problems.limit(5).collect()
    if bad:
        raise ValueError(f"seed rows break {sorted({r['rule'] for r in bad})}, e.g. {bad[0].asDict()}")


SEED_NUMBERS_SQL = """
SELECT Season, TeamID,
  CASE WHEN count(DISTINCT Seed) = 1 THEN min(Seed) END AS Seed,
  CASE WHEN count(DISTINCT Seed) = 1
       THEN CAST(nullif(regexp_extract(min(Seed), '([0-9]+)', 1), '') AS INTEGER) END AS seed_num,
  count(DISTINCT Seed) AS n_seeds
FROM seeds
WHERE Season IS NOT NULL AND TeamID IS NOT NULL
GROUP BY Season, TeamID
"""

CHECK_SEEDS_SQL = """
WITH r AS (
  SELECT Season, TeamID, Seed, count(*) AS n FROM seeds GROUP BY ALL),
k AS (
  SELECT Season, TeamID,
    list_sort(coalesce(list(Seed) FILTER (WHERE Seed IS NOT NULL), []::VARCHAR[])) AS seeds,
    CAST(sum(n) AS BIGINT) AS n_rows, max(n) AS max_n,
    bool_or(Seed IS NULL OR NOT regexp_matches(Seed, '[0-9]')) AS no_number
  FROM r WHERE Season IS NOT NULL AND TeamID IS NOT NULL
  GROUP BY Season, TeamID)
SELECT 'conflict' AS rule, Season, TeamID, seeds, n_rows FROM k WHERE len(seeds) >= 2
UNION ALL SELECT 'repeated', Season, TeamID, seeds, n_rows FROM k WHERE max_n > 1
UNION ALL SELECT 'no_number', Season, TeamID, seeds, n_rows FROM k WHERE no_number
UNION ALL
SELECT 'null_key', Season, TeamID,
  CASE WHEN Seed IS NULL THEN []::VARCHAR[] ELSE [Seed] END, n
FROM r WHERE Season IS NULL OR TeamID IS NULL
"""
