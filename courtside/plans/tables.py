"""Jobs that build and check the relational tables: one function per report.

Each job takes a session and the folder of input tables and returns a
DataFrame; nothing is collected.  ``Features`` holds the shared
intermediates (season statistics, seed numbers, labels, parsed requests) so
that a multi-output job builds each once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import checks, games, official, pairs, ratings, reports, requests, seeds, splits
from courtside.session import materialize, stored, work_dir
from courtside.sources import storage
from courtside.sources.tables import GAME_COLUMNS, GAMES_SCHEMA, Inputs

# The load time used by the point-in-time and restatement reports.
DEFAULT_CUTOFF = dt.datetime(2026, 4, 1)


class Features:
    """Shared intermediates of one input folder, built on first use.

    With ``persist=True`` the season statistics are cut from their lineage with
    a reliable checkpoint, because several outputs read them, and the wide
    labelled and requested tables are stored by columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, persist: bool = False):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.persist = persist

    @cached_property
    def stats(self) -> DataFrame:
        rows = games.team_season_stats(self.inputs.regular_games)
        return materialize(rows) if self.persist else rows

    @cached_property
    def seed_nums(self) -> DataFrame:
        return seeds.seed_numbers(self.inputs.seeds)

    @cached_property
    def labels(self) -> DataFrame:
        return pairs.tourney_labels(self.inputs.tourney_games)

    @cached_property
    def parsed(self) -> DataFrame:
        return requests.parse_requests(self.inputs.requests)

    @cached_property
    def labelled(self) -> DataFrame:
        rows = pairs.labelled_pairs(self.labels, self.seed_nums, self.stats)
        return stored(rows) if self.persist else rows

    @cached_property
    def requested(self) -> DataFrame:
        rows = pairs.requested_pairs(self.parsed, self.seed_nums, self.stats, self.inputs.teams)
        return stored(rows) if self.persist else rows

    @cached_property
    def pool(self) -> DataFrame:
        return pairs.holdout_pairs(self.labelled, self.parsed)

    @cached_property
    def split(self) -> DataFrame:
        """The pool, stored, with ``split`` = 'train' or 'validation'."""
        return splits.validation_split(stored(self.pool))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games as neutral lower-id/higher-id pairs."""
    return games.canonical_pairs(games.clean_games(Inputs(spark, data_dir).regular_games))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team and valid regular-season game."""
    return games.team_games(Inputs(spark, data_dir).regular_games)


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season form of every team in every season."""
    return games.team_season_stats(Inputs(spark, data_dir).regular_games)


def seed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved seed and seed line per team and season."""
    return seeds.seed_numbers(Inputs(spark, data_dir).seeds)


def tourney_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament games as labelled neutral pairs."""
    return pairs.tourney_labels(Inputs(spark, data_dir).tourney_games)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid requested matchups, parsed."""
    return requests.parse_requests(Inputs(spark, data_dir).requests)


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table: one row per tournament game."""
    return Features(spark, data_dir).labelled


def requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every requested pairing."""
    return Features(spark, data_dir).requested


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs that are not requested: the training pool."""
    return Features(spark, data_dir).pool.select("ID", "Season", "team_a", "team_b", "result")


def seed_matchup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of the better seed line per pairing of seed lines."""
    return reports.seed_matchup_rates(Features(spark, data_dir).labelled)


def validate_regular_games(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Regular-season rows that break a data rule; strict mode fails on unusable rows."""
    v = games.game_violations(Inputs(spark, data_dir).regular_games)
    if strict:
        games.assert_no_violations(v, games.REJECT_RULES, "regular_games")
    return v


def validate_tourney_games(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Tournament rows that break a data rule, repeated pairs included."""
    v = games.game_violations(Inputs(spark, data_dir).tourney_games, pair_rule=True)
    if strict:
        games.assert_no_violations(v, (*games.REJECT_RULES, games.PAIR_RULE), "tourney_games")
    return v


def write_cleaned(cleaned: DataFrame, quarantined: DataFrame, out: str) -> DataFrame:
    """Publish the cleaned table and its quarantine as a new version of ``out``.

    Readers of ``out`` see the newest complete version; earlier versions are
    left in place.  Returns the cleaned table as written.
    """
    spark = cleaned.sparkSession
    path = storage.publish(spark, out, {"cleaned": cleaned, "quarantine": quarantined})
    return spark.read.schema(GAMES_SCHEMA).parquet(f"{path}/cleaned").select(*GAME_COLUMNS)


def clean_regular_games(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the cleaned regular-season table and the quarantined rows; return the former."""
    g = Inputs(spark, data_dir).regular_games
    out = out or work_dir(spark, "clean_regular_games")
    return write_cleaned(games.clean_games(g), games.rejected_games(g), out)


def clean_tourney_games(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the cleaned tournament table and the quarantined rows; return the former."""
    g = Inputs(spark, data_dir).tourney_games
    out = out or work_dir(spark, "clean_tourney_games")
    q = games.quarantine(games.game_violations(g, pair_rule=True),
                         (*games.REJECT_RULES, games.PAIR_RULE))
    return write_cleaned(games.clean_tourney_games(g), q, out)


def check_seeds(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Seed rows that would break or distort the seed join."""
    problems = seeds.seed_problems(Inputs(spark, data_dir).seeds)
    if strict:
        seeds.assert_clean_seeds(problems)
    return problems


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids that are malformed, padded, repeated, reversed or unseeded."""
    inp = Inputs(spark, data_dir)
    return requests.request_problems(inp.requests, inp.seeds)


def check_team_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids unknown to the teams table or used outside their listed seasons."""
    inp = Inputs(spark, data_dir)
    return checks.team_reference_problems(inp.teams, inp.regular_games, inp.tourney_games,
                                          inp.seeds)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how many requested pairings can be fully featured."""
    return checks.request_coverage(Features(spark, data_dir).requested)


def point_in_time_stats(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Team-season statistics as they stood at ``as_of``."""
    return reports.point_in_time_stats(Inputs(spark, data_dir).regular_games, as_of)


def late_row_impact(spark: SparkSession, data_dir: str,
                    cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Team-season statistics restated by rows delivered after ``cutoff``."""
    return reports.late_row_impact(Inputs(spark, data_dir).regular_games, cutoff)


def narrow_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of the training pool by its labels alone; no statistics are computed for it."""
    feats = Features(spark, data_dir)
    return splits.validation_split(materialize(pairs.holdout_pairs(feats.labels, feats.parsed)))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pool split exactly into 'train' and a fifth 'validation'."""
    return narrow_split(spark, data_dir).select("ID", "Season", "result", "split")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four class-balanced folds over the training rows of the split."""
    train = narrow_split(spark, data_dir).where(F.col("split") == "train")
    return splits.stratified_folds(train).select("ID", "result", "fold")


def recent_form_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-season statistics over the final 30 days of the regular season."""
    return reports.recent_form_stats(Inputs(spark, data_dir).regular_games)


def requested_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested pairing's regular-season meetings that season and team_a's wins."""
    feats = Features(spark, data_dir)
    return reports.head_to_head(feats.parsed, feats.inputs.regular_games)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's strength in points per season, adjusted for opponents and home advantage."""
    return ratings.team_ratings(canonical_pairs(spark, data_dir))


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season pairings whose delivered games differ from the official results."""
    inp = Inputs(spark, data_dir)
    return official.result_differences(inp.regular_games, inp.results_feed)


def seed_line_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tournament games won by the worse seed line, with the seed gap."""
    return reports.seed_line_upsets(Features(spark, data_dir).labelled)
