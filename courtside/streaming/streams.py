"""Structured Streaming jobs over game and request feeds.

All jobs are exactly-once across restarts.  Each micro-batch is an ordinary
batch job that commits once to a store under its checkpoint's name and its
number, so one replayed after a stop is skipped; nothing is kept in a
streaming state store:

* ``land_games`` writes each distinct valid game row once and sets rejected
  rows aside with their rule;
* ``stream_season_stats`` keeps team-season statistics current: new distinct
  rows fold into per-key moments and every changed (Season, team) row is
  appended to a changelog table;
* ``stream_labelled_pairs`` grows the labelled table season by season; an id
  that two distinct games come to share disappears;
* ``stream_scores`` scores each distinct valid request once with a stored
  model loaded when the query starts.  Its answers are the ledger that tells
  which requests were answered.

A game may arrive years after its season and must still count, so no
watermark is ever put on the season or day.  Readers of the changelog keep
the newest row per key; ``compact_changelog`` periodically publishes that
newest state as a snapshot so reads stay proportional to recent change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators import official
from courtside.operators.games import game_violations, quarantine, valid_game
from courtside.operators.models import load_model, predict_proba
from courtside.operators.pairs import attach_seeds, attach_stats, attach_teams
from courtside.operators.requests import parse_requests
from courtside.session import stored
from courtside.sources import storage
from courtside.sources.tables import GAME_COLUMNS
from courtside.streaming.merge import (
    GAMES_DDL,
    DeliveryStore,
    commit_batch,
    game_moments,
    restate_labelled,
    stats_from_moments,
    update_moments,
)

BATCH = "_batch"
AVAILABLE_NOW = {"availableNow": True}
FEED = "games"
LANDED = f"landed_{FEED}"
QUARANTINE = "quarantine"
ANSWERS = "answers"
ANSWERS_DDL = "ID string, pred double, Season int"


def _start(df_writer, trigger: dict | None):
    return df_writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def latest_by_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest changelog row of every key, without bookkeeping columns."""
    return _newest_rows(changelog, keys).drop(BATCH)


def land_games(games: DataFrame, root: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Land a game feed in a delivery store: each distinct valid row once, rejects aside.

    Every micro-batch is deduplicated with an ordinary (partial and final)
    aggregation, so many copies of one row combine map-side, and only rows
    not landed yet are kept (the store's anti join, pruned to the batch's
    seasons and arrival times).  The landed rows are the state: nothing grows
    in a state store.  Each micro-batch commits once in the store's log under
    its checkpoint and number, so one replayed after a failure is skipped, and
    a new checkpoint on an old store loses and doubles nothing.
    """
    spark = games.sparkSession
    store = DeliveryStore(spark, root)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()

        def set_aside(s: DeliveryStore, attempt: str, fresh: dict, seasons: list[int]) -> None:
            quarantine(game_violations(batch.where(~valid_game()))).select("rule", "n_rows", *GAME_COLUMNS) \
                .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{root}/{QUARANTINE}")

        try:
            commit_batch(store, {FEED: batch}, [f"{checkpoint}#{batch_id}"], set_aside)
        finally:
            batch.unpersist()

    return _start(games.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(land), trigger)


def landed_games(spark: SparkSession, root: str) -> DataFrame:
    """The clean table of a landing store: every committed landed row."""
    return DeliveryStore(spark, root).read(LANDED, GAMES_DDL)


def landed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows of a landing store, with each rule they break and how often they came in their batch."""
    known = [c.attempt for c in DeliveryStore(spark, root).commits()]
    return spark.read.parquet(f"{root}/{QUARANTINE}").where(F.col("attempt").isin(known)).drop("attempt")


def stream_season_stats(games: DataFrame, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep team-season statistics current as game rows stream in, late rows included.

    Each micro-batch lands its new distinct rows in a delivery store under
    ``root`` (ordinary partial/final deduplication, so copies of one row
    combine map-side, and an anti join against landed rows), folds them into
    the per-(Season, team) moments, and appends the new statistics of every
    changed key to ``root/changelog``.  One logged commit per micro-batch id
    makes a replayed micro-batch a no-op; ``read_current`` or
    ``latest_by_key`` on the changelog gives the current table.
    """
    spark = games.sparkSession
    store = DeliveryStore(spark, root)

    def on_commit(s: DeliveryStore, attempt: str, fresh: dict, seasons: list[int]) -> None:
        delta = stored(game_moments(fresh["regular"]))  # read for the moments and for the changed keys
        changed = update_moments(s, attempt, delta, seasons).join(delta.select("Season", "team"), ["Season", "team"],
                                                                  "left_semi")
        stats_from_moments(changed).withColumn(BATCH, F.lit(len(s.commits()))) \
            .write.mode("append").parquet(f"{root}/changelog")

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit_batch(store, {"regular": batch}, [f"{checkpoint}#{batch_id}"], on_commit)

    return _start(games.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(apply), trigger)


def stream_labelled_pairs(tourney: DataFrame, seed_nums: DataFrame, stats: DataFrame,
                          root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Grow the labelled table as tournament rows stream in; ``current_labelled`` reads it.

    ``seed_nums`` and ``stats`` are static tables joined to the seasons that a
    micro-batch touches; pass them checkpointed so that it does not rebuild them.
    """
    store = DeliveryStore(tourney.sparkSession, root)

    def grow(batch: DataFrame, batch_id: int) -> None:
        commit_batch(store, {"tourney": batch}, [f"{checkpoint}#{batch_id}"],
                     lambda s, attempt, fresh, seasons: restate_labelled(s, attempt, seasons, seed_nums, stats))

    return _start(tourney.writeStream.option("checkpointLocation", checkpoint).foreachBatch(grow), trigger)


def stream_scores(spark: SparkSession, requests: DataFrame, model_path: str,
                  seed_nums: DataFrame, stats: DataFrame, teams: DataFrame, root: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score each distinct valid request once, as requests arrive, with a stored model.

    The answers are stored by season, so a micro-batch compares its requests
    with earlier answers of their own seasons only.
    """
    model, config = load_model(spark, model_path)
    store = DeliveryStore(spark, root)

    def answer(batch: DataFrame, batch_id: int) -> None:
        name = f"{checkpoint}#{batch_id}"
        if store.holds([name]):
            return
        asked = parse_requests(batch).persist()
        try:
            seasons = sorted(r[0] for r in asked.select("Season").distinct().collect())
            new = asked.join(store.read(ANSWERS, ANSWERS_DDL, seasons).select("ID"), "ID", "left_anti")
            features = attach_teams(attach_stats(attach_seeds(new, seed_nums), stats), teams)
            attempt = storage.new_version()
            store.write(ANSWERS, attempt, predict_proba(
                model, features.select("ID", "Season", *config["features"]), ["ID", "Season"]))
        finally:
            asked.unpersist()
        store.record(attempt, [name], seasons)

    return _start(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer), trigger)


def answered_requests(spark: SparkSession, root: str) -> DataFrame:
    """``ID`` and ``pred`` of every request answered so far."""
    return DeliveryStore(spark, root).read(ANSWERS, ANSWERS_DDL).select("ID", "pred")


def stream_official_results(messages: DataFrame, root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the standing of every official game as messages stream in, in any order.

    Each micro-batch is reduced to one standing per game and appended to
    ``root/log``.  Standings merge to the same result however often one is
    repeated, so a micro-batch replayed after a stop changes nothing.
    """
    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        official.merged(official.standings(batch)).withColumn("written", F.lit(storage.new_version())) \
            .write.mode("append").parquet(f"{root}/log")

    return _start(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(reduce_batch), trigger)


def publish_official_games(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current standing of every game: the last published table merged with newer batches."""
    rows = spark.read.parquet(f"{root}/log")
    upto = rows.agg(F.max("written")).first()[0]
    known = storage.current_note(spark, f"{root}/games")
    if known is not None:
        before = spark.read.parquet(f"{storage.current_path(spark, f'{root}/games')}/games")
        rows = rows.where(F.col("written") > known).drop("written").unionByName(before)
    path = storage.publish(spark, f"{root}/games", {"games": official.merged(rows)}, note=upto or "")
    return spark.read.parquet(f"{path}/games")


def _newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def compact_changelog(spark: SparkSession, changelog: str, keys: list[str],
                      snapshots: str) -> str:
    """Publish the newest changelog row of every key as a snapshot version.

    The snapshot keeps the bookkeeping columns and records the last micro-batch
    it covers, so ``read_current`` only scans newer changelog rows (their
    files carry a constant batch id, so Parquet statistics skip older ones).
    Nothing is deleted; old snapshot versions stay for the storage owner.
    """
    previous = storage.current_note(spark, snapshots)
    log = spark.read.parquet(changelog)
    upto = log.agg(F.max(BATCH)).first()[0]
    rows = log
    if previous is not None:
        rows = spark.read.parquet(f"{storage.current_path(spark, snapshots)}/rows") \
            .unionByName(log.where(F.col(BATCH) > int(previous)))
    return storage.publish(spark, snapshots, {"rows": _newest_rows(rows, keys)}, note=str(upto))


def read_current(spark: SparkSession, changelog: str, keys: list[str],
                 snapshots: str | None = None) -> DataFrame:
    """The current table behind a changelog: the last snapshot plus newer changes."""
    log = spark.read.parquet(changelog)
    upto = storage.current_note(spark, snapshots) if snapshots else None
    if upto is not None:
        snap = spark.read.parquet(f"{storage.current_path(spark, snapshots)}/rows")
        log = snap.unionByName(log.where(F.col(BATCH) > int(upto)))
    return latest_by_key(log, keys)
