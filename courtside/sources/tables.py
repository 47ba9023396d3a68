"""Declared schemas of the input tables and how to load them.

Every read applies the declared schema rather than inferring one, so a
column that changes type upstream fails loudly instead of silently
re-typing a whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_COLUMNS = [
    "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT", "ingested_at",
]

GAMES_SCHEMA = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("DayNum", T.IntegerType()),
    T.StructField("WTeamID", T.LongType()),
    T.StructField("WScore", T.IntegerType()),
    T.StructField("LTeamID", T.LongType()),
    T.StructField("LScore", T.IntegerType()),
    T.StructField("WLoc", T.StringType()),
    T.StructField("NumOT", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SEEDS_SCHEMA = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("Seed", T.StringType()),
    T.StructField("TeamID", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([T.StructField("ID", T.StringType())])

TEAMS_SCHEMA = T.StructType([
    T.StructField("TeamID", T.LongType()),
    T.StructField("TeamName", T.StringType()),
    T.StructField("FirstD1Season", T.IntegerType()),
    T.StructField("LastD1Season", T.IntegerType()),
])

SEASONS_SCHEMA = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("DayZero", T.TimestampNTZType()),
    T.StructField("RegionW", T.StringType()),
    T.StructField("RegionX", T.StringType()),
    T.StructField("RegionY", T.StringType()),
    T.StructField("RegionZ", T.StringType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("parameters", T.StructType([
        T.StructField("C", T.DoubleType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("hidden_layer_sizes", T.ArrayType(T.IntegerType())),
        T.StructField("solver", T.StringType()),
    ])),
])

SEED_SLOTS_SCHEMA = T.StructType([
    T.StructField("Seed", T.StringType()),
    T.StructField("GameRound", T.IntegerType()),
    T.StructField("GameSlot", T.StringType()),
    T.StructField("EarlyDayNum", T.IntegerType()),
    T.StructField("LateDayNum", T.IntegerType()),
])

RESULTS_FEED_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("status", T.StringType()),
    *[f for f in GAMES_SCHEMA if f.name != "ingested_at"],
    T.StructField("arrived_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "seed_slots": SEED_SLOTS_SCHEMA,
    "results_feed": RESULTS_FEED_SCHEMA,
    "regular_games": GAMES_SCHEMA,
    "tourney_games": GAMES_SCHEMA,
    "seeds": SEEDS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "seasons": SEASONS_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
