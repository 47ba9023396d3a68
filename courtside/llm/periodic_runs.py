"""Finds stretches of text that repeat with a period, and collapses them to their first period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import mixed

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SquareCatcher:
    """Finds the runs of a stream of words while it grows.

    Level ``t`` cuts the stream into blocks of ``m = 2**t`` words.  A finished
    block catches squares of periods from ``2m - 1`` to ``4m - 2``: such a
    square's first half holds a whole block, and the same words come again one
    period later.  So every new word compares the ``m`` words that end with it
    with the only two blocks that lie at such a distance.  Where they agree,
    the agreement is followed to both ends; its two copies together are a run.

    Stretches are compared by 64-bit names, each made from the names of its
    halves.
    """

    def __init__(self, largest_period: int, exponent: int = 2):
        self.exponent, self.size = exponent, 0
        levels = max(1, (largest_period + 1) // 2).bit_length()
        self.names = [np.zeros(0, np.uint64) for _ in range(levels)]
        self.open = np.zeros((0, 3), np.int64)
        self.found = np.zeros((0, 3), np.int64)

    def append(self, words: np.ndarray) -> None:
        """Add words, given as 64-bit hashes, to the end of the stream."""
        old, self.size = self.size, self.size + len(words)
        caught = [self.open]
        for t, before in enumerate(self.names):
            if t == 0:
                self.names[0] = np.concatenate([before, words])
            else:
                half, below = 1 << (t - 1), self.names[t - 1]
                fresh = np.zeros(self.size - old, np.uint64)
                at = min(max(old, half), self.size)
                with np.errstate(over="ignore"):
                    fresh[at - old:] = mixed(below[at - half:self.size - half] * np.uint64(0x9E3779B97F4A7C15)
                                             + below[at:], t)
                self.names[t] = np.concatenate([before, fresh])
            caught.append(self.catch(t, old))
        self.follow(np.concatenate(caught))

    def catch(self, t: int, old: int) -> np.ndarray:
        """Agreements ``first, last, period`` of words from ``old`` on with the finished blocks of a level."""
        m, names = 1 << t, self.names[t]
        ends, periods = [], []
        for far in (3 * m - 2, 4 * m - 2):  # where the words behind the first block that meet it begin
            block = max(0, old - far) // m
            stream = names[far + block * m:]
            blocks = names[m - 1::m][block:block + -(-len(stream) // m)]
            hit = np.flatnonzero(stream == np.repeat(blocks, m)[:len(stream)])
            ends.append(hit + far + block * m)
            periods.append(far - m + 1 + hit % m)
        end, period = np.concatenate(ends), np.concatenate(periods)
        order = np.lexsort((end, period))
        end, period = end[order], period[order]
        # Neighbouring blocks that agree at one distance belong together.
        apart = (np.diff(end) != m) | (np.diff(period) != 0)
        head, tail = np.r_[True, apart][:len(end)], np.r_[apart, True][:len(end)]
        return np.stack([end[head] - m + 1, end[tail], period[head]], 1)

    def follow(self, agreed: np.ndarray) -> None:
        """Stretch agreements as far as the words allow and keep those that are runs."""
        first, last, period = (x.copy() for x in agreed.T)
        for t in range(len(self.names) - 1, -1, -1):
            m, names = 1 << t, self.names[t]
            going = np.arange(len(first))
            while len(going):
                end = first[going] - 1
                going = going[end - period[going] >= m - 1]
                end = first[going] - 1
                going = going[names[end] == names[end - period[going]]]
                first[going] -= m
            going = np.arange(len(last))
            while len(going):
                going = going[last[going] + m < self.size]
                end = last[going] + m
                going = going[names[end] == names[end - period[going]]]
                last[going] += m
        still = last == self.size - 1
        self.open = np.unique(np.stack([first, last, period], 1)[still], axis=0)
        run = (last + 1 - first) >= (self.exponent - 1) * period
        runs = np.stack([first - period, last + 1, period], 1)[run]
        self.found = np.concatenate([self.found, runs])

    def runs(self) -> np.ndarray:
        """``start, end, period`` of every run of at least ``exponent`` periods, by start, then period.

        A run met again at a multiple of its period, or before it had ended,
        is listed once.
        """
        start, end, period = self.found.T
        order = np.lexsort((-end, period, start))
        rows = self.found[order]
        rows = rows[np.r_[True, (rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 2] != rows[:-1, 2])][:len(rows)]]
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        rows = rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)][:len(rows)]]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def even_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where the texts of a column add up to about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def collapse(texts: pa.Array, exponent: int, shortest: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text and the text without their repeats."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.not_equal(flat, "")
    words = flat.filter(real)
    offsets = lists.offsets.to_numpy()
    starts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[offsets - offsets[0]]
    counts = np.diff(starts)
    # All texts form one stream; a word of its own behind each keeps runs from crossing.
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    stream = np.arange(len(words) + len(counts), dtype=np.int64) + len(words)
    stream[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = codes
    catcher = SquareCatcher(int(counts.max(initial=0)) // exponent, exponent)
    catcher.append(mixed(stream.astype(np.uint64), 0))
    start, end, period = catcher.runs().T
    long = end - start >= shortest
    start, end, period = start[long], end[long], period[long]
    text = np.searchsorted(starts[:-1] + np.arange(len(counts)), start, "right") - 1
    first, last = start - text, end - text

    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, first + period, 1)
    np.add.at(marks, last, -1)
    kept = np.cumsum(marks)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
    plain = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays([first - starts[text], last - first, period], ["start", "length", "period"])
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))]).astype(np.int32)
    return pa.ListArray.from_arrays(per_text, rows), plain


def collapsed_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Find periodic stretches of words in every text and drop all but their first period.

    A run is a stretch of words with smallest period ``p`` that cannot be
    longer on either side, spans at least ``exponent`` periods and has
    ``shortest`` words or more.  Words are separated by ASCII white space.
    Returns a row per input row: ``doc_id, runs`` (``start, length, period``
    in words, by start, then period) and ``text``, the kept words joined by
    one space.  Null and empty texts have no runs and an empty text.
    """
    def find(batches):
        for b in even_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([b.column(0), *collapse(b.column(1), exponent, shortest)],
                                             ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id long, runs {RUNS}, text string")
