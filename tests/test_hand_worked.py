"""Small hand-built tables with known answers, including odd rows.

All team ids, seeds and scores below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions.columns import seed_number
from courtside.operators import games, pairs, requests, seeds
from courtside.sources.tables import GAMES_SCHEMA, SEEDS_SCHEMA

T0 = dt.datetime(2021, 1, 1, 12, 0, 0)


def game_rows(spark, rows):
    full = [(s, d, w, ws, lo, ls, loc, ot, T0 + dt.timedelta(minutes=i))
            for i, (s, d, w, ws, lo, ls, loc, ot) in enumerate(rows)]
    return spark.createDataFrame(full, GAMES_SCHEMA)


@pytest.fixture
def regular(spark):
    # One row per venue case; made up for the test.
    return game_rows(spark, [
        (2021, 10, 1101, 80, 1102, 70, "H", 0),
        (2021, 20, 1102, 75, 1101, 60, "H", 0),
        (2021, 30, 1103, 66, 1101, 64, "A", 1),
        (2021, 40, 1101, 90, 1102, 50, "N", 0),
    ])


def test_season_stats_by_hand(regular):
    got = {r["team"]: r for r in games.team_season_stats(regular).collect()}
    t1, t2, t3 = got[1101], got[1102], got[1103]
    assert t1["score_mean"] == 73.5 and t1["score_std"] == pytest.approx(13.988090, abs=1e-6)
    assert (t1["score_min"], t1["score_max"], t1["count_games"]) == (60, 90, 4)
    assert t1["diff_mean"] == 8.25 and t1["diff_std"] == pytest.approx(23.5)
    assert (t1["diff_min"], t1["diff_max"], t1["is_home_mean"]) == (-15, 40, 0.5)
    assert t2["score_mean"] == 65.0 and t2["score_std"] == pytest.approx(13.228757, abs=1e-6)
    assert t2["diff_mean"] == pytest.approx(-11.666667, abs=1e-6)
    assert t2["diff_std"] == pytest.approx(27.537853, abs=1e-6)
    assert t2["is_home_mean"] == pytest.approx(1 / 3)
    assert t3["score_std"] is None and t3["diff_std"] is None
    assert (t3["score_mean"], t3["diff_mean"], t3["is_home_mean"], t3["count_games"]) == \
        (66.0, 2.0, 0.0, 1)


def test_labelled_pairs_by_hand(spark, regular):
    tourney = game_rows(spark, [
        (2021, 136, 1101, 70, 1104, 55, "N", 0),
        (2021, 137, 1103, 68, 1101, 61, "N", 0),
    ])
    # Seeds made up for the test; 1102 is seeded but plays no tournament game.
    seed_rows = spark.createDataFrame(
        [(2021, "W01", 1101), (2021, "X11b", 1102), (2021, "W08", 1103), (2021, "W16a", 1104)],
        SEEDS_SCHEMA)
    stats = games.team_season_stats(regular)
    labelled = pairs.labelled_pairs(pairs.tourney_labels(tourney), seeds.seed_numbers(seed_rows),
                                    stats)
    got = {r["ID"]: r for r in labelled.collect()}
    a = got["2021_1101_1104"]
    assert (a["score_a"], a["score_b"], a["result"]) == (70, 55, 1)
    assert (a["team_a_seed_num"], a["team_b_seed_num"]) == (1, 16)
    assert all(a[c] is None for c in pairs.stat_columns("b"))
    b = got["2021_1101_1103"]
    assert (b["score_a"], b["score_b"], b["result"]) == (61, 68, 0)
    assert (b["team_a_seed_num"], b["team_b_seed_num"]) == (1, 8)
    assert b["score_std_b"] is None and b["diff_std_b"] is None

    req = spark.createDataFrame([("2021_1101_1103",), ("2021_1102_1103",)], "ID string")
    pool = pairs.holdout_pairs(labelled, requests.parse_requests(req))
    assert [r["ID"] for r in pool.collect()] == ["2021_1101_1104"]


def test_seed_number_edge_cases(spark):
    df = spark.createDataFrame([("W01",), ("Z16b",), ("W",), (None,), (" X05",), ("z16b",)],
                               "Seed string")
    assert [r[0] for r in df.select(seed_number("Seed")).collect()] == [1, 16, None, None, 5, 16]


def test_split_id_edge_cases(spark):
    # Request ids made up for the test, with padding and malformed variants.
    raw = ["2021_1101", "2021_1101_1102_x", " 2021_1103_1104\r", "2021_1105_1104",
           "2021_1101_1102_x", "a_1_2", "2021__1"]
    df = spark.createDataFrame([(r,) for r in raw], "ID string")
    got = {r["ID"]: (r["Season"], r["team_a"], r["team_b"])
           for r in requests.parse_requests(df).collect()}
    assert got == {"2021_1101_1102_x": (2021, 1101, 1102), "2021_1103_1104": (2021, 1103, 1104),
                   "2021_1105_1104": (2021, 1105, 1104)}
    seed_rows = spark.createDataFrame([(2021, "W01", 1103), (2021, "W02", 1104)], SEEDS_SCHEMA)
    rules = {(r["rule"], r["ID"]) for r in requests.request_problems(df, seed_rows).collect()}
    assert ("malformed", "2021_1101") in rules and ("malformed", "a_1_2") in rules
    assert ("padded", " 2021_1103_1104\r") in rules
    assert ("extra_parts", "2021_1101_1102_x") in rules and ("repeated", "2021_1101_1102_x") in rules
    assert ("order", "2021_1105_1104") in rules and ("unseeded", "2021_1105_1104") in rules
    assert ("unseeded", " 2021_1103_1104\r") not in rules


def test_home_flag_for_missing_and_stray_venues(spark):
    df = game_rows(spark, [(2021, 1, 1101, 70, 1102, 60, None, 0),
                           (2021, 2, 1101, 70, 1102, 60, "X", 0),
                           (2021, 3, 1102, 70, 1101, 60, "h", 0)])
    rows = games.canonical_pairs(df).collect()
    assert all(r["is_home_a"] == 0 and r["is_home_b"] == 0 for r in rows)
    assert all(r["loc_b"] is None for r in rows)


def test_validation_reports_self_play_and_null_ids(spark):
    df = game_rows(spark, [(2021, 1, 1101, 70, 1101, 60, "H", 0),
                           (2021, 2, 1101, 70, None, 60, "H", 0),
                           (2021, 3, 1101, 70, 1102, 60, "H", 0)])
    v = games.game_violations(df)
    assert sorted(r["rule"] for r in v.collect()) == ["null_key", "self_play"]
    with pytest.raises(ValueError):
        games.assert_no_violations(v, games.REJECT_RULES, "games")
    assert games.clean_games(df).count() == 1


def test_exact_repeats_count_once_and_pairs_meeting_twice_are_dropped(spark):
    rows = [(2021, 136, 1101, 70, 1102, 60, "N", 0)]
    df = game_rows(spark, rows).unionByName(game_rows(spark, rows))
    assert pairs.tourney_labels(df).count() == 1
    twice = game_rows(spark, [(2021, 136, 1101, 70, 1102, 60, "N", 0),
                              (2021, 140, 1102, 70, 1101, 60, "N", 0)])
    assert pairs.tourney_labels(twice).count() == 0
    v = games.game_violations(twice, pair_rule=True)
    assert v.where(F.col("rule") == "repeated_pair").count() == 2


def test_conflicting_seeds_are_reported_and_resolved_to_null(spark):
    # Seeds made up for the test: one conflict, one repeat, one without a number.
    df = spark.createDataFrame([(2021, "W01", 1101), (2021, "X03", 1101), (2021, "W02", 1102),
                                (2021, "W02", 1102), (2021, "TBD", 1103)], SEEDS_SCHEMA)
    got = {r["TeamID"]: r for r in seeds.seed_numbers(df).collect()}
    assert got[1101]["Seed"] is None and got[1101]["n_seeds"] == 2
    assert got[1102]["seed_num"] == 2 and got[1103]["seed_num"] is None
    rules = {(r["rule"], r["TeamID"]) for r in seeds.seed_problems(df).collect()}
    assert rules == {("conflict", 1101), ("repeated", 1102), ("no_number", 1103)}


def test_pair_laws_flag_self_play_and_missing_ids(spark):
    df = game_rows(spark, [(2021, 1, 1101, 70, 1101, 60, "H", 0),
                           (2021, 2, None, 70, 1102, 60, "H", 0),
                           (2021, 3, 1103, 70, 1102, 60, "H", 0)])
    assert sorted(r["DayNum"] for r in games.pair_law_violations(df).collect()) == [1, 2]
    assert games.pair_law_violations(games.clean_games(df)).count() == 0
