"""Approximate nearest neighbours with a pruned directed graph per shard."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read, stored
from courtside.llm.vectors import matrix, nearest_in_blocks, ranked, usable

HITS = "query_id long, vec_id long, score double"


def distances(x: np.ndarray, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own rows of ``x``; row -1 is infinitely far."""
    gap = x[rows] - points[:, None, :]
    return np.where(rows >= 0, np.einsum("brd,brd->br", gap, gap), np.inf).astype(np.float32)


def beam_search(x: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph towards each point: ``(beam, passed)``, both rows of ``x`` or -1.

    All points walk at once.  Each step opens the nearest unopened row of a
    point's beam and keeps the ``width`` nearest rows met so far; a point is
    done when its whole beam is open.
    """
    beam = np.full((len(points), width), -1, np.int32)
    beam[:, 0] = start
    far = distances(x, beam, points)
    opened = beam < 0
    passed, going = [], np.arange(len(points))
    while len(going):
        b, f, o = beam[going], far[going], opened[going]
        pick = np.argmin(np.where(o, np.inf, f), 1)
        rows = np.arange(len(going))
        here = b[rows, pick]
        o[rows, pick] = True
        step = np.full(len(points), -1, np.int32)
        step[going] = here
        passed.append(step)
        near = graph[here].copy()
        near[(near[:, :, None] == b[:, None, :]).any(2)] = -1
        b = np.concatenate([b, near], 1)
        f = np.concatenate([f, distances(x, near, points[going])], 1)
        o = np.concatenate([o, near < 0], 1)
        keep = np.argpartition(f, width - 1, 1)[:, :width]
        b, f, o = (np.take_along_axis(a, keep, 1) for a in (b, f, o))
        beam[going], far[going], opened[going] = b, f, o
        going = going[~o.all(1)]
    return np.take_along_axis(beam, np.argsort(far, 1), 1), np.stack(passed, 1)


def prune(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Keep up to ``degree`` diverse neighbours of each node.

    The nearest candidate is kept; it removes every candidate that lies
    closer to it, by the factor ``relax``, than to the node.  Repeat.
    """
    near = np.sort(np.where(near == nodes[:, None], -1, near), 1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    kept = np.full((len(nodes), degree), -1, np.int32)
    for low in range(0, len(nodes), 256):
        some = near[low:low + 256]
        far = distances(x, some, x[nodes[low:low + 256]])
        points = x[some]
        norms = np.einsum("bcd,bcd->bc", points, points)
        between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        rows = np.arange(len(some))
        for i in range(degree):
            pick = np.argmin(far, 1)
            alive = np.isfinite(far[rows, pick])
            if not alive.any():
                break
            kept[low + rows[alive], i] = some[rows[alive], pick[alive]]
            far[relax**2 * between[rows, pick] <= far] = np.inf
            far[rows, pick] = np.inf
    return kept


def build_graph(x: np.ndarray, degree: int, width: int, relax: float) -> tuple[np.ndarray, int]:
    """Insert the rows in growing batches; returns each row's out-neighbours and the entry row.

    A batch finds its candidates by searching the graph built so far, keeps
    diverse ones, and is offered to them as a neighbour in return.
    """
    order = np.random.default_rng(1).permutation(len(x)).astype(np.int32)
    middle = int(np.argmin(((x - x.mean(0)) ** 2).sum(1))) if len(x) else 0
    order = np.concatenate([[middle], order[order != middle]]).astype(np.int32)
    graph = np.full((len(x), degree), -1, np.int32)
    done = 1
    while done < len(x):
        nodes = order[done:done + min(done, 1000)]
        beam, passed = beam_search(x, graph, middle, x[nodes], width)
        graph[nodes] = prune(x, nodes, np.concatenate([beam, passed], 1), degree, relax)
        heads, tails = np.repeat(nodes, degree), graph[nodes].ravel()
        heads, tails = heads[tails >= 0], tails[tails >= 0]
        by_tail = np.argsort(tails, kind="stable")
        heads, tails = heads[by_tail], tails[by_tail]
        told, first, count = np.unique(tails, return_index=True, return_counts=True)
        turn = np.arange(len(tails)) - np.repeat(first, count)
        for low in range(0, count.max(initial=0), degree):
            part = (turn >= low) & (turn < low + degree)
            rows = np.searchsorted(told, tails[part])
            offered = np.full((len(told), degree), -1, np.int32)
            offered[rows, turn[part] - low] = heads[part]
            some = np.unique(rows)
            both = np.concatenate([graph[told[some]], offered[some]], 1)
            full = (both >= 0).sum(1) > degree
            graph[told[some[~full]]] = -np.sort(-both[~full], 1)[:, :degree]
            graph[told[some[full]]] = prune(x, told[some[full]], both[full], degree, relax)
        done += len(nodes)
    return graph, middle


def build_index(vectors: DataFrame, k: int, rows_per_shard: int, degree: int, width: int,
                relax: float) -> tuple[DataFrame, int]:
    """A graph per shard of distinct vectors, as rows ``block, data``, and the number of shards.

    Copies of a vector share one node, which lists its ``k + 1`` smallest
    ids: no search can return more of them.
    """
    total = vectors.count()
    smallest = lambda ids: F.slice(F.sort_array(ids), 1, k + 1)
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(max(8, total // 100_000)))
    nodes = stored(vectors.groupBy("v", salt.alias("salt")).agg(smallest(F.collect_list("vec_id")).alias("ids"))
                   .groupBy("v").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")))
    shards = max(1, -(-nodes.count() // rows_per_shard))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.iloc[np.argsort([i[0] for i in group["ids"]])]
        exact = matrix(group["v"].tolist())
        x = (exact / np.abs(exact).max()).astype(np.float32)
        graph, start = build_graph(x, degree, width, relax)
        data = {"exact": exact, "x": x, "graph": graph, "start": start, "ids": group["ids"].tolist()}
        return pd.DataFrame({"block": [int(group["block"].iloc[0])], "data": [pickle.dumps(data, 5)]})

    placed = nodes.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    return stored(placed.groupBy("block").applyInPandas(build, "block int, data binary")), shards


def neighbours(vectors: DataFrame, queries: DataFrame, k: int, rows_per_shard: int = 8192,
               degree: int = 40, build_width: int = 48, width: int = 128,
               relax: float = 1.1) -> DataFrame:
    """About the ``k`` nearest candidates of each query by Euclidean distance.

    Every vector is indexed; each shard's graph is searched with a beam of
    ``width`` and the shards' best hits are merged.  Distances are exact, in
    double precision.  A query's own id is no candidate; ties go to the
    smaller id; shorter vectors count as ending in zeros.
    """
    index, shards = build_index(vectors, k, rows_per_shard, degree, build_width, relax)

    def search(data: bytes):
        shard = pickle.loads(data)
        exact = shard["exact"]
        width_here = exact.shape[1]

        def answer(queries: pd.DataFrame) -> pd.DataFrame:
            hits, whole = [], matrix(queries["v"].tolist(), width_here)
            given, beyond = whole[:, :width_here], (whole[:, width_here:] ** 2).sum(1)
            points = (given / np.abs(exact).max()).astype(np.float32)
            beams = np.concatenate([beam_search(shard["x"], shard["graph"], shard["start"], points[i:i + 256], width)[0]
                                    for i in range(0, len(points), 256)])
            for vec_id, v, rest, beam in zip(queries["vec_id"], given, beyond, beams):
                beam = beam[beam >= 0][: k + 1]
                score = np.sqrt(((exact[beam] - v) ** 2).sum(1) + rest)
                found = [(vec_id, i, s) for row, s in zip(beam, score) for i in shard["ids"][row] if i != vec_id]
                hits += sorted(found, key=lambda h: (h[2], h[1]))[:k]
            return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"])

        return answer

    return ranked(nearest_in_blocks(index, shards, queries, search, HITS), F.col("score"), k)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every 100th embedding; zero vectors take no part."""
    vectors = stored(usable(read(spark, data_dir, "embeddings"))
                     .where(F.exists("v", lambda x: x != 0)))
    return neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)
