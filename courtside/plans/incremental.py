"""Incrementally maintained tables, fed by daily deliveries of game results.

The deliveries are the game tables cut by the calendar date of
``ingested_at``, applied in date order.  Both jobs keep their state in a
``DeliveryStore`` under the session's work folder (or a given root), so a
stopped run resumes at the first batch not yet applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.seeds import seed_numbers
from courtside.session import fresh_dir
from courtside.sources.tables import Inputs
from courtside.streaming.merge import (
    DeliveryStore,
    apply_deliveries,
    current_labelled,
    current_stats,
    game_moments,
    restate_labelled,
    stats_from_moments,
    update_moments,
)

# Delivery dates that one commit applies at most when a backlog is replayed: the same for a backlog
# of any length.  A feed that is merged daily has one date pending and commits it alone.
DATES_PER_COMMIT = 1000


def merge_team_season_stats(spark: SparkSession, root: str, regular_games: DataFrame,
                            per_commit: int) -> DataFrame:
    """Apply pending daily deliveries of regular-season games; return the current statistics."""
    store = DeliveryStore(spark, root)
    apply_deliveries(store, {"regular": regular_games}, per_commit,
                     lambda s, attempt, fresh, seasons: update_moments(
                         s, attempt, game_moments(fresh["regular"]), seasons))
    return current_stats(store)


def team_season_stats_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                            per_commit: int = DATES_PER_COMMIT) -> DataFrame:
    """Replay the regular-season delivery backlog into a stored statistics table."""
    return merge_team_season_stats(spark, root or fresh_dir(spark, "stats_store"),
                                   Inputs(spark, data_dir).regular_games, per_commit)


def merge_labelled_pairs(spark: SparkSession, root: str, tourney_games: DataFrame,
                         regular_games: DataFrame, seeds: DataFrame,
                         per_commit: int) -> DataFrame:
    """Apply pending deliveries of both game feeds; return the current labelled table.

    Each commit re-derives the labelled rows of the seasons it touched only,
    with seeds from the seeds table and statistics from the merged moments.
    """
    seed_nums = seed_numbers(seeds)

    def on_commit(store: DeliveryStore, attempt: str, fresh: dict, seasons: list[int]) -> None:
        moments = update_moments(store, attempt, game_moments(fresh["regular"]), seasons)
        restate_labelled(store, attempt, seasons, seed_nums, stats_from_moments(moments))

    store = DeliveryStore(spark, root)
    apply_deliveries(store, {"tourney": tourney_games, "regular": regular_games}, per_commit, on_commit)
    return current_labelled(store)


def labelled_pairs_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                         per_commit: int = DATES_PER_COMMIT) -> DataFrame:
    """Replay the delivery backlog of both game feeds into a stored labelled table."""
    inp = Inputs(spark, data_dir)
    return merge_labelled_pairs(spark, root or fresh_dir(spark, "labelled_store"),
                                inp.tourney_games, inp.regular_games, inp.seeds, per_commit)
