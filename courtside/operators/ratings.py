"""Power ratings: each team's strength in points, adjusted for opponents and home advantage.

Per season, the ratings ``r`` and one home edge ``h`` minimise the squared
error of ``diff_a = r[team_a] - r[team_b] + h * home`` over all games, plus the
sum of squares of all unknowns.  The normal equations have one entry per pair
of teams that met.  They are solved for all seasons at once by conjugate
gradients.  A season's teams are dealt into chunks, and its pairs into blocks by
the chunks of both teams.  The blocks stay where they are; a step sends them the
chunks' values as arrays, so what moves grows with the teams, not the games.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import stored

# The steps travel to the executors with each job, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-4
CHUNK_TEAMS = 400_000  # about as many teams of a season share a chunk
BLOCK_PAIRS = 4_000_000  # about as many pairs share a block

CHUNK = ["Season", "chunk"]
BLOCK = ["Season", "low", "high", "part"]
VECTORS = ("scale", "home", "x", "r", "p", "q")  # of a chunk, one value per team
SUMS = ("rr", "rz", "pq", "qz", "qq", "hp")
STATE = "Season int, chunk int, " + ", ".join([f"{v} binary" for v in VECTORS] + [f"{s} double" for s in SUMS])


def _row(**values) -> pa.Table:
    """One row: arrays as their bytes, whole numbers as int."""
    return pa.table({k: pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], pa.int32() if isinstance(v, int) else None)
                     for k, v in values.items()})


def _array(row: dict, name: str, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def meetings(pairs: DataFrame) -> DataFrame:
    """One row per season and pair of teams with a scored game: games, and sums of margins and home flags."""
    home, diff = F.col("is_home_a") - F.col("is_home_b"), F.col("diff_a")
    return pairs.where(diff.isNotNull()).groupBy(
        "Season", F.col("team_a").cast("long").alias("team_a"), F.col("team_b").cast("long").alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(home).alias("home"), F.sum(diff).cast("double").alias("diff"),
        F.sum(home * home).alias("home_games"), F.sum(home * diff).cast("double").alias("home_diff"))


def team_sums(met: DataFrame) -> DataFrame:
    """Each team's games, home games less away games, and summed margin: ``Season, team, games, home, diff``."""
    sides = F.array(F.struct(F.col("team_a").alias("team"), "games", "home", "diff"),
                    F.struct(F.col("team_b").alias("team"), "games", (-F.col("home")).alias("home"), (-F.col("diff")).alias("diff")))
    return met.select("Season", F.inline(sides)).groupBy("Season", "team").agg(
        *[F.sum(c).alias(c) for c in ("games", "home", "diff")])


def _pack_teams(key: tuple, teams: pa.Table) -> pa.Table:
    teams = teams.sort_by("team")
    return _row(Season=key[0].as_py(), chunk=key[1].as_py(), **{c: teams[c].to_numpy() for c in ("team", "games", "home", "diff")})


def _pack_pairs(key: tuple, met: pa.Table, chunks: pa.Table) -> pa.Table:
    """A block's pairs by the places of their teams in the two chunks."""
    block = {k: v.as_py() for k, v in zip(BLOCK, key)}
    if not len(met):
        return _row(**block, first=b"", second=b"", games=b"").slice(0, 0)
    ids = {c["chunk"]: _array(c, "team", np.int64) for c in chunks.to_pylist()}
    low, high = block["low"], block["high"]
    return _row(**block, first=np.searchsorted(ids[low], met["first"].to_numpy()).astype(np.int32),
                second=np.searchsorted(ids[high], met["second"].to_numpy()).astype(np.int32),
                games=met["games"].to_numpy().astype(np.int32))


def _multiply(key: tuple, blocks: pa.Table, chunks: pa.Table) -> pa.Table:
    """What a block's pairs add to the product of the equations with ``p``, per chunk."""
    p = {c["chunk"]: _array(c, "p") for c in chunks.to_pylist()}
    q = {c: np.zeros(len(v)) for c, v in p.items()}
    for block in blocks.to_pylist():
        first, second, games = (_array(block, c, np.int32) for c in ("first", "second", "games"))
        low, high = block["low"], block["high"]
        q[low] -= np.bincount(first, games * p[high][second], len(p[low]))
        q[high] -= np.bincount(second, games * p[low][first], len(p[high]))
    return pa.table({"Season": [key[0].as_py()] * len(q), "chunk": list(q), "q": [v.tobytes() for v in q.values()]},
                    pa.schema([("Season", pa.int32()), ("chunk", pa.int32()), ("q", pa.binary())]))


def _advance(steps: dict[int, tuple[float, float]]):
    """A function that moves every chunk along ``p`` by its season's step and chooses the next ``p``."""
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                move, keep = steps[row["Season"]]
                scale, home, x, r, p, q = (_array(row, v) for v in VECTORS)
                r = r - move * q
                new = dict(zip(VECTORS, (scale, home, x + move * p, r, r / scale + keep * p, q)))
                yield from _row(**{**row, **new}).to_batches()
    return advance


def _gather(home_p: dict[int, float]):
    """A function that completes a chunk's product ``q`` and the sums that the next step needs."""
    def gather(key: tuple, chunks: pa.Table, parts: pa.Table) -> pa.Table:
        row, = chunks.to_pylist()
        scale, home, x, r, p, _ = (_array(row, v) for v in VECTORS)
        q = scale * p + home * home_p[row["Season"]]
        for part in parts.to_pylist():
            q += _array(part, "q")
        sums = r @ r, r @ (r / scale), p @ q, r @ (q / scale), q @ (q / scale), home @ p
        return _row(**{**row, "q": q, **{k: float(v) for k, v in zip(SUMS, sums)}})
    return gather


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            team = _array(row, "team", np.int64)
            yield pa.RecordBatch.from_pydict({
                "Season": pa.array(np.full(len(team), row["Season"], np.int32)), "team": team,
                "games": _array(row, "games", np.int64), "rating": _array(row, "x")})


def team_ratings(pairs: DataFrame, tolerance: float = TOLERANCE, chunk_teams: int = CHUNK_TEAMS,
                 block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``Season, team, games, rating, home_edge`` of every team with a scored game.

    Every eigenvalue of the equations is at least 1, so the distance to the
    exact solution is never above the length of the residual; steps go on
    until that is below ``tolerance`` in every season, or down to the rounding
    error of the season's own margins.  Sums that are not finite, or more than
    twice as many steps as a season has unknowns, raise an error.  Only one
    row of sums per season reaches the driver, which keeps the home edges.
    """
    spark = pairs.sparkSession
    met = stored(meetings(pairs))
    teams = stored(team_sums(met))
    seasons = met.groupBy("Season").agg(F.count(F.lit(1)).alias("pairs"), F.sum("home_games").alias("d"),
                                        F.sum("home_diff").alias("r")).collect()
    sizes = teams.groupBy("Season").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("diff") ** 2).alias("rr")).collect()
    # The home edge is one more unknown of each season: its entry in scale, x, r and p.
    edge = {s["Season"]: {"scale": s["d"] + 1.0, "x": 0.0, "r": s["r"], "p": s["r"] / (s["d"] + 1.0)} for s in seasons}
    enough = {s["Season"]: max(tolerance**2, 1e-24 * (s["rr"] + edge[s["Season"]]["r"] ** 2)) for s in sizes}
    n_chunks = -(-max((s["n"] for s in sizes), default=1) // chunk_teams)
    n_parts = -(-max((s["pairs"] for s in seasons), default=1) // (block_pairs * n_chunks**2))

    def chunk_of(team: str):
        return F.pmod(F.xxhash64(team), F.lit(n_chunks)).cast("int")

    def to_blocks(chunks: DataFrame, *columns: str) -> DataFrame:
        """Every chunk's row once for each block that may hold its teams."""
        each = chunks.select(*CHUNK, *columns, F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("other"))
        return each.select("Season", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"), "chunk", *columns)

    packed = stored(teams.withColumn("chunk", chunk_of("team")).groupBy(*CHUNK).applyInArrow(
        _pack_teams, "Season int, chunk int, team binary, games binary, home binary, diff binary"))
    a, b = (F.struct(chunk_of(t).alias("chunk"), F.col(t).alias("team")) for t in ("team_a", "team_b"))
    dealt = met.select("Season", F.least(a, b).alias("l"), F.greatest(a, b).alias("h"), "games").select(
        "Season", F.col("l.chunk").alias("low"), F.col("h.chunk").alias("high"),
        F.pmod(F.xxhash64("l.team", "h.team"), F.lit(n_parts)).cast("int").alias("part"),
        F.col("l.team").alias("first"), F.col("h.team").alias("second"), "games")
    n_blocks = max(1, len(seasons) * n_parts * n_chunks * (n_chunks + 1) // 2)
    blocks = dealt.groupBy(*BLOCK).cogroup(to_blocks(packed, "team").groupBy(*BLOCK)).applyInArrow(
        _pack_pairs, "Season int, low int, high int, part int, first binary, second binary, games binary")
    blocks = blocks.repartition(n_blocks, *BLOCK).sortWithinPartitions(*BLOCK).persist()
    try:
        state = packed.mapInArrow(_start, STATE)
        for step_number in range(2 * max((s["n"] + 1 for s in sizes), default=0) + 2):
            parts = blocks.groupBy(*BLOCK).cogroup(to_blocks(state, "p").groupBy(*BLOCK)).applyInArrow(
                _multiply, "Season int, chunk int, q binary")
            state = stored(state.groupBy(*CHUNK).cogroup(parts.groupBy(*CHUNK)).applyInArrow(
                _gather({s: e["p"] for s, e in edge.items()}), STATE))
            sums = state.groupBy("Season").agg(*[F.sum(s).alias(s) for s in SUMS]).collect()
            steps, settled = {}, True
            for s in sums:
                e = edge[s["Season"]]
                q = e["scale"] * e["p"] + s["hp"]
                rr, rz = s["rr"] + e["r"] ** 2, s["rz"] + e["r"] ** 2 / e["scale"]
                if not math.isfinite(rr):
                    raise ValueError("team ratings need finite margins")
                settled = settled and rr <= enough[s["Season"]]
                pq = s["pq"] + e["p"] * q
                move = rz / pq if pq > 0 else 0.0
                left = rz - 2 * move * (s["qz"] + e["r"] * q / e["scale"]) + move**2 * (s["qq"] + q**2 / e["scale"])
                steps[s["Season"]] = move, max(left, 0.0) / rz if rz > 0 else 0.0, q
            if settled:
                break
            for season, (move, keep, q) in steps.items():
                e = edge[season]
                e["x"], e["r"] = e["x"] + move * e["p"], e["r"] - move * q
                e["p"] = e["r"] / e["scale"] + keep * e["p"]
            state = state.mapInArrow(_advance({s: v[:2] for s, v in steps.items()}), STATE)
        else:
            raise ArithmeticError(f"team ratings did not settle in {step_number + 1} steps")
    finally:
        blocks.unpersist()
    edges = spark.createDataFrame([(s, e["x"]) for s, e in edge.items()], "Season int, home_edge double")
    return (packed.select(*CHUNK, "team", "games").join(state.select(*CHUNK, "x"), CHUNK)
            .mapInArrow(_unpack, "Season int, team long, games long, rating double").join(F.broadcast(edges), "Season"))


def _start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first state of every chunk: all ratings zero."""
    for batch in batches:
        for row in batch.to_pylist():
            scale, home, r = _array(row, "games", np.int64) + 1.0, _array(row, "home", np.int64) * 1.0, _array(row, "diff")
            zero = np.zeros(len(r))
            yield from _row(Season=row["Season"], chunk=row["chunk"], scale=scale, home=home, x=zero, r=r, p=r / scale,
                            q=zero, **dict.fromkeys(SUMS, 0.0)).to_batches()
