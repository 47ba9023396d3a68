"""Pack tokenised documents into fixed windows by solving for length combinations."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import read, stored
from courtside.llm.tokens import piece_tokenizer, small_batches

WINDOW = 4096
UNIT = 64
PIECES = ("doc_id long, start long, length int, doc_tokens long, checks array<long>")


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Tokenise every text (null: empty), end it with ``end_id`` and cut it into few lengths.

    A document gives its full windows, then the largest multiple of ``UNIT``
    ids, then the rest, so all pieces of a corpus have one of 127 lengths.
    ``checks`` holds a CRC-32 for each block of ``UNIT`` ids (little-endian,
    unsigned 32-bit), from which the checksum of any later cut follows.
    """
    def cut(batches):
        pieces = piece_tokenizer(tokenizer, keeps_spaces=False)
        for b in small_batches(batches):
            rows = []
            for doc, ids in zip(b.column(0).to_pylist(), pieces.texts_ids(b.column(1))):
                total, data = len(ids) + 1, memoryview(np.append(ids, end_id).astype("<u4").tobytes())
                marks = [zlib.crc32(data[i:i + 4 * UNIT]) for i in range(0, 4 * total, 4 * UNIT)]
                body = total // UNIT * UNIT
                edges = sorted({*range(0, total, WINDOW), body, total})
                rows += [(doc, x, y - x, total, marks[x // UNIT:-(-y // UNIT)])
                         for x, y in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32(),
                                                             pa.int64(), pa.list_(pa.int64())])],
                ["doc_id", "start", "length", "doc_tokens", "checks"]) if rows else b.slice(0, 0)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def combinations(units: int, parts: int, least: int = 1) -> list[list[int]]:
    """Every way to write ``units`` as a sum of at most ``parts`` rising parts."""
    if parts == 0:
        return []
    return [[units]] * (units >= least) + [
        [first, *rest] for first in range(least, units // 2 + 1)
        for rest in combinations(units - first, parts - 1, first)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """``x >= 0`` that brings ``a @ x`` close to ``b``, by exact steps along one coordinate at a time."""
    x, left, norms = np.zeros(a.shape[1]), b.astype(float).copy(), (a * a).sum(0)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(a.shape[1]):
            new = max(0.0, x[j] + a[:, j] @ left / norms[j])
            if new != x[j]:
                left -= a[:, j] * (new - x[j])
                moved, x[j] = max(moved, abs(new - x[j])), new
        if moved < 0.5:
            break
    return x


class Plan:
    """Which piece goes where, for whole runs of equal pieces at once.

    Pieces of one length are numbered from 0.  A row ``(length, low, high,
    skip, take, sequence, slot)`` sends ids ``skip`` to ``skip + take`` of the
    pieces ``low <= number < high`` to the sequences from ``sequence`` on, one
    each.  Its size depends on the number of lengths, not of documents.
    """

    def __init__(self, histogram: dict[int, int]):
        self.rows: list[tuple[int, ...]] = []
        self.left = defaultdict(list, {n: [(n, 0, c, 0)] for n, c in histogram.items() if c})
        self.sequences = 0

    def count(self, length: int) -> int:
        return sum(high - low for _, low, high, _ in self.left.get(length, ()))

    def draw(self, length: int, count: int) -> list[tuple[int, int, int, int]]:
        """Take ``count`` pieces of a length out of what is left."""
        drawn = []
        while count:
            source, low, high, skip = self.left[length].pop()
            mid = min(high, low + count)
            drawn.append((source, low, mid, skip))
            count -= mid - low
            if mid < high:
                self.left[length].append((source, mid, high, skip))
        if not self.left[length]:
            del self.left[length]
        return drawn

    def fill(self, parts: list[int], times: int, cut: tuple[int, int] | None = None) -> None:
        """Lay out ``times`` sequences of these lengths, and the head of a longer piece if cut."""
        for slot, length in enumerate([*parts, *([cut[0]] if cut else [])]):
            take = cut[1] if slot == len(parts) else length
            at = self.sequences
            for source, low, high, skip in self.draw(length, times):
                self.rows.append((source, low, high, skip, take, at, slot))
                at += high - low
                if take < length:
                    self.left[length - take].append((source, low, high, skip + take))
        self.sequences += times

    def solve(self, parts: int) -> None:
        """Repeat the combinations that fill a window exactly, as least squares asks."""
        units = WINDOW // UNIT
        options = combinations(units, parts)
        a = np.zeros((units, len(options)))
        for j, option in enumerate(options):
            np.add.at(a[:, j], np.array(option) - 1, 1)
        wanted = np.array([self.count((u + 1) * UNIT) for u in range(units)])
        for j in np.argsort(-(x := non_negative_least_squares(a, wanted)), kind="stable"):
            used = {u * UNIT: options[j].count(u) for u in options[j]}
            times = min([int(x[j]), *(self.count(n) // m for n, m in used.items())])
            if times:
                self.fill([u * UNIT for u in options[j]], times)

    def pack_rest(self) -> None:
        """Longest first; where a gap stays and only longer pieces are left, cut one to fit."""
        while self.left:
            room, parts, counts = WINDOW, [], {n: self.count(n) for n in self.left}
            for n in sorted(counts, reverse=True):
                fits = min(room // n, counts[n])
                parts += [n] * fits
                room -= n * fits
            spare = [n for n in counts if n > room >= UNIT and counts[n] > parts.count(n)]
            cut = (min(spare), room // UNIT * UNIT) if spare else None
            needs = {n: parts.count(n) + (cut is not None and cut[0] == n) for n in {*parts, *(cut or ())[:1]}}
            self.fill(parts, min(counts[n] // m for n, m in needs.items()), cut)


def pack(pieces: DataFrame, parts: int = 3) -> DataFrame:
    """Assign pieces to sequences of at most ``WINDOW`` ids.

    The histogram of piece lengths (127 at most) comes to the driver, which
    solves how often each combination of up to ``parts`` lengths is used,
    rounds down and packs the rest greedily.  Pieces are then numbered within
    their length, in parallel, and join the plan.  All sequences but the last
    few are full.  Returns ``doc_id, start, length, doc_tokens, checks,
    sequence_id, offset``.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    plan = Plan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})
    plan.solve(parts)
    plan.pack_rest()
    groups = max(64, total // 200_000)
    rows = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = rows.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    firsts = stored(sizes.select("length", "group", before.alias("first")))
    turn = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start"))
    numbered = (rows.withColumn("turn", turn).join(firsts, ["length", "group"])
                .withColumn("number", F.col("first") + F.col("turn") - 1))
    places = spark.createDataFrame(
        plan.rows, "length int, low long, high long, skip int, take int, sequence long, slot int")
    n, p = numbered.alias("n"), F.broadcast(places).alias("p")
    placed = (n.join(p, (F.col("n.length") == F.col("p.length"))
                     & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
              .select("doc_id", (F.col("start") + F.col("skip")).alias("start"),
                      F.col("take").cast("long").alias("length"), "doc_tokens",
                      F.slice("checks", (F.col("skip") / UNIT).cast("int") + 1,
                              F.ceil(F.col("take") / UNIT).cast("int")).alias("checks"),
                      (F.col("sequence") + F.col("number") - F.col("low")).alias("sequence_id"), "slot"))
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot")) - F.col("length")
    return placed.withColumn("offset", offset).drop("slot")


def joined_checksums(checks: pd.Series, lengths: pd.Series) -> pd.Series:
    """CRC-32 of each piece from those of its blocks.

    Appending a block shifts the checksum so far by the block's bytes; CRC-32
    is linear, so the shift is the checksum run over zeros, without the part
    that zeros alone would give.
    """
    def join(blocks, length):
        crc = int(blocks[0])
        for i, block in enumerate(blocks[1:], 1):
            zeros = bytes(4 * min(UNIT, length - i * UNIT))
            crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ int(block)
        return crc

    return pd.Series([join(b, n) for b, n in zip(checks, lengths)], dtype="int64")


def packed_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece, with the checksum of its ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  Null and empty texts hold the end id alone; rows that repeat a
    document are packed each time.  An empty table gives no rows.
    """
    checksum = F.pandas_udf(joined_checksums, "long")
    return (pack(stored(cut_pieces(docs, tokenizer)))
            .select("doc_id", "start", "length", checksum("checks", "length").alias("ids_crc32"),
                    "doc_tokens", "sequence_id", "offset"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read(spark, data_dir, "documents"), path)
