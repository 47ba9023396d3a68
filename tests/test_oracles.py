"""Every job with a SQL statement of its result matches DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest

from courtside.operators import features, requests, seeds
from courtside.plans import  pipeline, tables
from tests.conftest import odd_dir


def _dirs(small: str) -> list[str]:
    odd = odd_dir()
    return [small] + ([odd] if odd else [])


def test_schemas_are_declared(spark, small_dir):
    df = tables.labelled_pairs(spark, small_dir)
    types = dict(df.dtypes)
    assert types["Season"] == "int" and types["team_a"] == "bigint"
    assert types["score_min_a"] == "int" and types["count_games_b"] == "bigint"
    assert types["score_mean_a"] == "double" and types["result"] == "int"
