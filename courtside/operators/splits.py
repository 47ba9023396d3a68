"""Exact, repeatable splits and cross-validation folds.

``DataFrame.sample`` and ``randomSplit`` give approximate sizes that depend
on partitioning.  Here every row has a pseudo-random place,
``md5('<seed>:' + id)``, and parts are cut at exact counts of rows in that
order.  The rows are never sorted or moved: their places are counted in
buckets, only the bucket that holds a cut is counted again more finely, and
once it is small its rows give the place and id at which to cut.  The parts
then follow from a comparison in each row, whatever its task, and the same
input gives the same parts under any partitioning or row order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A place has 60 bits, of which each count resolves 12 more: 4096 buckets around each cut.
PLACE_BITS = 60
STEP_BITS = 12
# A bucket of at most this many rows is read rather than counted again.
SMALL_BUCKET = 10_000

VALIDATION_SEED = 42
FOLD_SEED = 7


@dataclass(frozen=True)
class Cut:
    """The cut behind row ``rank`` of a bucket, in one stratum."""

    stratum: tuple
    rank: int
    bucket: int = 0
    rows: int = 0

    def narrowed(self, counts: dict[int, int]) -> Cut:
        """The same cut in the finer bucket that holds it."""
        before = 0
        for bucket in sorted(b for b in counts if b >> STEP_BITS == self.bucket):
            if before + counts[bucket] >= self.rank:
                return replace(self, rank=self.rank - before, bucket=bucket, rows=counts[bucket])
            before += counts[bucket]
        raise ValueError("the rows changed while they were counted")


def part_number(df: DataFrame, key: str, seed: int, ends: Callable[[int], list[int]],
                strata: Sequence[str] = ()) -> Column:
    """The part of each row of ``df``, from 0, as a column to add to it.

    ``ends(n)`` lists how many rows of a stratum of ``n`` lie in the first
    part, the first two, and so on.  ``key`` must be unique within a stratum;
    ``strata`` are columns of few values, such as a 0/1 label.  ``df`` is
    counted a few times, so pass a stored table.
    """
    text = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    place = F.conv(F.substring(text, 1, PLACE_BITS // 4), 16, 10).cast("long")
    rows = df.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(strata)], F.col(key).alias("_key"),
                     place.alias("_place"))
    names = [f"_s{i}" for i in range(len(strata))]

    def within(cut: Cut, columns: Sequence[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, cut.stratum)],
                      F.lit(True))

    def near(cuts: list[Cut], shift: int) -> DataFrame:
        hits = [within(c, names) & (F.shiftright("_place", shift) == c.bucket) for c in cuts]
        return rows.where(reduce(or_, hits, F.lit(False)))

    cuts: list[Cut] | None = None
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        some = rows if cuts is None else near(cuts, shift + STEP_BITS)
        counts: dict[tuple, dict[int, int]] = defaultdict(dict)
        for *stratum, bucket, n in some.groupBy(*names, F.shiftright("_place", shift)).count().collect():
            counts[tuple(stratum)][bucket] = n
        if cuts is None:
            cuts = [Cut(s, rank) for s, c in counts.items() for rank in ends(sum(c.values()))]
            # A part that ends before the first row needs no place: every row lies behind it.
            none, cuts = [c for c in cuts if not c.rank], [c for c in cuts if c.rank]
        cuts = [c.narrowed(counts[c.stratum]) for c in cuts]
        if all(c.rows <= SMALL_BUCKET for c in cuts):
            break
    bucket = F.shiftright("_place", shift)
    turn = F.row_number().over(Window.partitionBy(*names, bucket).orderBy("_place", "_key"))
    last = [within(c, names) & (bucket == c.bucket) & (F.col("_turn") == c.rank) for c in cuts]
    found = near(cuts, shift).withColumn("_turn", turn).where(reduce(or_, last, F.lit(False))).collect()
    behind = [within(c, strata) for c in none]
    for row in found:
        at = F.struct(F.lit(row["_place"]), F.lit(row["_key"]))
        repeats = sum((c.stratum, c.bucket, c.rank) == (tuple(row[n] for n in names), row["_place"] >> shift, row["_turn"])
                      for c in cuts)
        behind += [within(Cut(tuple(row[n] for n in names), 0), strata) & (F.struct(place, F.col(key)) > at)] * repeats
    return reduce(add, [b.cast("int") for b in behind], F.lit(0))


def validation_split(pool: DataFrame, key: str = "ID", fraction: float = 0.2,
                     seed: int = VALIDATION_SEED) -> DataFrame:
    """Mark exactly ``floor(fraction * n)`` rows 'validation' and the rest 'train'.

    The draw is without replacement and without stratification; which rows
    are drawn depends only on the ids and the seed.
    """
    part = part_number(pool, key, seed, lambda n: [int(fraction * n)])
    return pool.withColumn("split", F.when(part == 0, "validation").otherwise("train"))


def stratified_folds(train: DataFrame, label: str = "result", key: str = "ID", k: int = 4,
                     seed: int = FOLD_SEED) -> DataFrame:
    """Assign each row a ``fold`` in 0..k-1; per class the fold sizes differ by at most one."""
    part = part_number(train, key, seed, lambda n: [n * i // k for i in range(1, k)], [label])
    return train.withColumn("fold", part)
