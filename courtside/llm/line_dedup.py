"""Remove repeated lines: an exact set-similarity join with prefix, length and position filters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import bit_filter, held, mixed, read, stored, whole_groups
from courtside.llm.tokens import small_batches

LEVELS = 1 << 16
BITS = ["b0", "b1", "b2", "b3"]
BLOCK = 1 << 20  # rows that share a token and are searched in one piece
ENTRY = np.dtype([("token", "<u8"), ("size", "<i4"), ("place", "<i4"), ("line", "<u8"), ("b0", "<u8"), ("b1", "<u8")])

STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C15
with np.errstate(over="ignore"):
    POWERS, INVERSES = (np.cumprod(np.r_[np.uint64(1), np.full(STEP, x, np.uint64)]) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
CODES = mixed(np.arange(1, 257, dtype=np.uint64), 3)
CODES[[*range(9, 14), *range(28, 33)]] = 0  # white space


def line_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each line, split at white space, as 64-bit hashes: ``(starts, hashes)``.

    Hashes are polynomials of a word's bytes, summed over the whole buffer
    in steps of fixed size, so no word becomes an object of its own.
    """
    if not pc.any(pc.greater(pc.binary_length(lines), 0)).as_py():
        return np.zeros(len(lines) + 1, np.int64), np.zeros(0, np.uint64)
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets.astype(np.int64) - offsets[0]
    wide = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    if len(wide):
        data = data.copy()
        for space in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000":
            code = space.encode()
            at = wide[wide + len(code) <= len(data)]
            for i, byte in enumerate(code):
                at = at[data[at + i] == byte]
            for i in range(len(code)):
                data[at + i] = 32
    letter = (CODES != 0)[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = letter[edges]
    starts = np.flatnonzero(first)
    hashes, high = np.zeros(len(starts), np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for at in range(0, len(data), STEP):
            part = CODES[data[at:at + STEP]]
            part *= POWERS[:len(part)]
            a, b = max(np.searchsorted(starts, at, "right") - 1, 0), np.searchsorted(starts, at + STEP)
            if a < b:
                hashes[a:b] += np.add.reduceat(part, np.maximum(starts[a:b] - at, 0)) * high
            high *= POWERS[STEP]
        back = np.cumprod(np.r_[np.uint64(1), np.full(len(data) // STEP, INVERSES[STEP], np.uint64)])
        hashes *= INVERSES[starts % STEP] * back[starts // STEP]
    return np.searchsorted(starts, offsets), mixed(hashes, 4)


def split_lines(texts: pa.Array):
    """Lines of each text in lower case without outer white space: ``(owner, number, lines, hash)``."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pc.utf8_trim_whitespace(pc.utf8_lower(lists.flatten()))
    counts = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = pd.util.hash_array(lines.to_numpy(zero_copy_only=False), categorize=False) if len(lines) else np.zeros(0, np.uint64)
    return owner, number, lines, hashes


def token_sets(lines: pa.Array, levels: np.ndarray):
    """Distinct tokens of each line, rarest first: ``(starts, tokens)``.

    A token has 54 bits: its level of frequency, then its hash, so numeric
    order is the order of rarity, the same for every line.  Lines are sorted
    1,024 at a time, with a line's number in the ten bits that are left.
    """
    starts, hashes = line_words(lines)
    tokens = levels[hashes >> np.uint64(48)] << np.uint64(46) | hashes >> np.uint64(18)
    tokens |= np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(54), np.diff(starts))
    for at in range(0, len(lines), 1024):
        tokens[starts[at]:starts[min(at + 1024, len(lines))]].sort()
    new = np.ones(len(tokens), bool)
    new[1:] = tokens[1:] != tokens[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return np.concatenate([[0], np.cumsum(new)])[starts], tokens[new] & np.uint64((1 << 54) - 1)


def parity(starts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """256 parity bits per set, as four words.  Two sets differ in at least as many tokens as in parity bits."""
    flips = np.zeros((len(tokens) + 1, 4), np.uint64)
    flips[np.arange(len(tokens)), (tokens >> np.uint64(6) & np.uint64(3)).astype(int)] = np.uint64(1) << (tokens & np.uint64(63))
    if len(starts) < 2:
        return np.zeros((0, 4), np.uint64)
    return np.where(np.diff(starts)[:, None] > 0, np.bitwise_xor.reduceat(flips, starts[:-1]), np.uint64(0))


def prefix_length(size, similarity: float):
    """Tokens that two sets must share one of, to reach the similarity: the rarest ``size - ceil(s size) + 1``."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def may_match(size, place, bits, i, j, similarity: float) -> np.ndarray:
    """Length, position and parity filters for rows ``i`` and ``j``; never refuses a true match.

    Rows share a token, at ``place`` in either set.  Tokens before it can only
    match tokens before it, and those behind it tokens behind it.
    """
    both = size[i] + size[j]
    common = np.ceil(similarity / (1 + similarity) * both - 1e-9)
    most = 1 + np.minimum(place[i], place[j]) + np.minimum(size[i] - place[i], size[j] - place[j]) - 1
    return ((np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j]) - 1e-9) & (most >= common)
            & (np.bitwise_count(bits[i] ^ bits[j]).sum(1, dtype=int) <= both - 2 * common))


def matchable(a: str, b: str, similarity: float, bits: list[str]) -> Column:
    """``may_match`` for two rows of a join."""
    size, place = ([F.col(f"{side}.{name}") for side in (a, b)] for name in ("size", "place"))
    both = size[0] + size[1]
    common = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    differing = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in bits)
    return ((F.least(*size) >= F.greatest(*size) * similarity - 1e-9) & (differing <= both - 2 * common)
            & (F.least(*place) + F.least(size[0] - place[0], size[1] - place[1]) >= common))


def token_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of all tokens by the first 16 bits of their hashes: a table of fixed size."""
    def count(batches):
        sums = np.zeros(LEVELS, np.int64)
        for b in small_batches(batches):
            sums += np.bincount((line_words(pc.utf8_lower(pc.fill_null(b.column(0), "")))[1] >> np.uint64(48)).astype(np.int64), minlength=LEVELS)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["bucket", "n"])

    found = (docs.select("text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(LEVELS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Level of frequency, from 0 to 255, of each entry of ``token_counts``."""
    return np.minimum(255, 5 * np.log2(np.maximum(counts, 1))).astype(np.uint64)


def partnered(rows: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(copied, rows, found)``: lines with exact copies, the distinct rows, and which of them have a possible match.

    Rows are ordered by token and size; each looks both ways for the first
    row of its token that passes the filters.
    """
    rows = rows[np.lexsort((rows["line"], rows["size"], rows["token"]))]
    twin = (rows["token"][1:] == rows["token"][:-1]) & (rows["line"][1:] == rows["line"][:-1])
    copied = np.unique(rows["line"][1:][twin])
    rows = rows[np.concatenate([[True], ~twin])]
    token, size, place = (rows[c].astype(np.int64) for c in ("token", "size", "place"))  # columns of their own are read faster
    bits = np.stack([rows["b0"], rows["b1"]], 1)
    found = np.zeros(len(rows), bool)
    for way in (1, -1):
        seek, lag = np.flatnonzero(~found), way
        while len(seek):
            other = seek + lag
            inside = (other >= 0) & (other < len(token))
            seek, other = seek[inside], other[inside]
            same = token[seek] == token[other]
            seek, other = seek[same], other[same]
            near = np.minimum(size[seek], size[other]) >= similarity * np.maximum(size[seek], size[other]) - 1e-9
            seek, other = seek[near], other[near]
            hit = may_match(size, place, bits, seek, other, similarity)
            found[seek[hit]] = found[other[hit]] = True
            seek, lag = seek[~hit], lag + way
    return copied, rows, found


def partnered_lines(docs: DataFrame, counts: np.ndarray, similarity: float, block: int = BLOCK) -> list[np.ndarray]:
    """Bit filters of the lines that have exact copies, and of those with a possible near match.

    Each line sends its rarest tokens, with size and parity bits, to where
    the token's rows meet; rows travel packed, many to a value.  A line counts as
    partnered at the first other line that passes the filters.  Most lines
    have none, and only partnered ones are looked at again.

    A token that occurs more than ``block`` times is split by line into
    blocks.  Rows that find no partner in their own block are then joined
    with all rows of the token, so the split loses no match.
    """
    known = docs.sparkSession.sparkContext.broadcast((frequency_levels(counts), np.maximum(1, -(-counts // block)).astype(np.uint64)))
    groups = np.uint64(max(1, int(counts.sum()) // block))

    def blocks_of(tokens):
        return known.value[1][(tokens >> np.uint64(30) & np.uint64(LEVELS - 1))]

    def prefixes(batches):
        for b in small_batches(batches):
            _, _, lines, hashes = split_lines(b.column(0))
            once, first, count = np.unique(hashes, return_index=True, return_counts=True)
            starts, tokens = token_sets(lines.take(pa.array(first)), known.value[0])
            size = np.diff(starts)
            four = parity(starts, tokens)
            bits = four[:, :2] ^ four[:, 2:]  # folded to 128 bits, as every line sends them
            take = np.where(size > 0, prefix_length(size, similarity), 0)
            row = np.repeat(np.arange(len(once)), take)
            place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
            twice = np.repeat(np.arange(len(row)), np.minimum(count[row], 2))  # copies in this batch: two stand for all
            row, place = row[twice], place[twice]
            out = np.empty(len(row), ENTRY)
            out["token"], out["size"], out["place"] = tokens[starts[row] + place], size[row], place
            out["line"], out["b0"], out["b1"] = once[row] >> np.uint64(24), bits[row, 0], bits[row, 1]
            group = mixed(out["token"] + out["line"] % blocks_of(out["token"]), 5) % groups
            order = np.argsort(group, kind="stable")
            group, out = group[order], out[order]
            at = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
            ends = (np.append(at, len(out)) * ENTRY.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(out.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(group[at].view(np.int64)), packed], ["group", "rows"])

    def search(batches):
        for table in whole_groups(batches, 1):
            key = table.column(0).to_numpy()
            for at in np.unique(key, return_index=True)[1]:
                values = table.column(1).slice(at, int(np.searchsorted(key, key[at], "right")) - at)
                copied, rows, found = partnered(np.frombuffer(b"".join(values.to_pylist()), ENTRY), similarity)
                split = blocks_of(rows["token"]) > 1
                lines = np.unique(rows["line"][found & ~split])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.concatenate([copied, lines]) << np.uint64(24)).view(np.int64)),
                     pa.array(np.arange(len(copied) + len(lines)) >= len(copied)),
                     *(pa.nulls(len(copied) + len(lines), t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))], names)
                rows, found = rows[split], found[split]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((rows["line"] << np.uint64(24)).view(np.int64)), pa.array(np.ones(len(rows), bool), mask=~found),
                     *(pa.array(np.ascontiguousarray(rows[c]).view(t)) for c, t in
                       (("token", np.int64), ("size", np.int32), ("place", np.int32), ("b0", np.int64), ("b1", np.int64)))], names)

    names = ["line", "near", "token", "size", "place", "b0", "b1"]
    rows = (docs.select("text").mapInArrow(prefixes, "group long, rows binary")
            .repartition("group").sortWithinPartitions("group"))
    partners = stored(rows.mapInArrow(search, "line long, near boolean, token long, size int, place int, b0 long, b1 long"))
    split = partners.where("token is not null")
    apart = (split.where("near is null").alias("a").join(split.alias("b"), (F.col("a.token") == F.col("b.token"))
                                                         & (F.col("a.line") != F.col("b.line")) & matchable("a", "b", similarity, ["b0", "b1"]),
                                                         "left_semi").select("line"))
    return [bit_filter(partners.where("not near").select("line")), bit_filter(partners.where("near").select("line").union(apart))]


def possible_repeats(docs: DataFrame, levels: np.ndarray, partners: list[np.ndarray]) -> DataFrame:
    """Every line that a filter holds: ``doc, text_key, number, line, size, b0 to b3, tokens``.

    Only lines with a possible near match carry their tokens.
    """
    known = docs.sparkSession.sparkContext.broadcast((levels, partners))

    def find(batches):
        ranks, (copied, near) = known.value
        for b in small_batches(batches):
            owner, number, lines, hashes = split_lines(b.column(2))
            some = np.flatnonzero(held(copied, hashes) | held(near, hashes))
            starts, tokens = token_sets(lines.take(pa.array(some)), ranks)
            size = np.diff(starts)
            needed = held(near, hashes[some])
            ends = np.concatenate([[0], np.cumsum(np.where(needed, size, 0))]).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[np.repeat(needed, size)].view(np.int64)))
            out = pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(owner[some])), b.column(1).take(pa.array(owner[some])),
                 pa.array(number[some].astype(np.int32)), pa.array(hashes[some].view(np.int64)),
                 pa.array(size.astype(np.int32)), *map(pa.array, parity(starts, tokens).view(np.int64).T), sets],
                ["doc", "text_key", "number", "line", "size", *BITS, "tokens"])
            yield out.filter(pa.array(size > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find, "doc long, text_key long, number int, line long, size int, b0 long, b1 long, b2 long, b3 long, "
              "tokens array<long>")


def nearest_earlier(prefixes: DataFrame, similarity: float, window: int = BLOCK // 8) -> DataFrame:
    """Pairs ``line, other``: per rare token, the nearest earlier line that passes the filters.

    Each row looks back over at most ``window`` or so rows of its token, which is
    all that a task holds.  Where that was not enough, ``other`` is null.
    """
    def search(batches):
        tail, more = None, False
        for batch in batches:
            table = pa.Table.from_batches([batch] if tail is None else [*tail.to_batches(), batch]).combine_chunks()
            if not batch.num_rows:
                continue
            token, _, _, line, size, place, *bits = (c.to_numpy() for c in table.columns)
            size, bits, lag = size.astype(np.int64), np.stack(bits, 1).view(np.uint64), 1
            seek = np.arange(len(token) - batch.num_rows, len(token))
            while len(seek):
                out = seek < lag
                left = seek[out & (token[seek] == token[0])] if more else seek[:0]
                seek = seek[~out]
                seek = seek[token[seek] == token[seek - lag]]
                hit = may_match(size, place, bits, seek, seek - lag, similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([line[seek[hit]], line[left]])),
                     pa.array(np.concatenate([line[seek[hit] - lag], line[left]]), mask=np.arange(hit.sum() + len(left)) >= hit.sum())],
                    ["line", "other"])
                seek, lag = seek[~hit], lag + 1
            start = len(token) - int(np.argmax(token[::-1] != token[-1])) if token[0] != token[-1] else 0
            more = (more and start == 0) or len(token) - start > window
            tail = table.slice(max(start, len(token) - window))

    return (prefixes.select("token", "doc", "number", "line", "size", "place", *BITS).repartition("token")
            .sortWithinPartitions("token", "doc", "number", "line").mapInArrow(search, "line long, other long").distinct())


def repeated_lines(docs: DataFrame, similarity: float = 0.8, block: int = BLOCK) -> DataFrame:
    """Lines that repeat an earlier one: ``doc, text_key, number``.

    A line is a set of lower-case tokens; it repeats an earlier line, by
    ``doc_id`` and place, if the Jaccard similarity of their sets reaches
    ``similarity``.  Blank lines are left alone.

    Rows that share a token are searched in pieces of about ``block`` rows; a
    line that finds no match within its piece is joined with the others.
    """
    counts = token_counts(docs)
    found = stored(possible_repeats(docs, frequency_levels(counts), partnered_lines(docs, counts, similarity, block)))
    first = F.min(F.struct("doc", "number", "size", *BITS, "tokens")).alias("first")
    lines = stored(found.groupBy("line").agg(first).select("line", "first.*"))
    near = lines.where(F.size("tokens") > 0)
    sets = near.select("line", "size", "tokens")

    def prefixes(lines: DataFrame) -> DataFrame:
        need = F.ceil(F.col("size") * similarity - 1e-9).cast("int")
        return lines.select("*", F.posexplode(F.slice("tokens", 1, F.col("size") - need + 1)).alias("place", "token"))

    def similar(a: str, b: str) -> Column:
        common = F.size(F.array_intersect(f"{a}.tokens", f"{b}.tokens"))
        return common >= (F.col(f"{a}.size") + F.col(f"{b}.size") - common) * similarity - 1e-9

    nearest = stored(nearest_earlier(prefixes(near), similarity, max(1, block // 8)))
    settled = stored(nearest.join(sets.alias("a"), "line").join(sets.alias("b"), F.col("other") == F.col("b.line"))
                     .where(similar("a", "b")).select(nearest["line"]).distinct())
    asking = stored(prefixes(near.join(nearest.join(settled, "line", "left_anti").select("line").distinct(), "line", "left_semi")))
    places = prefixes(near).select("line", "place", "token").join(asking.select("token").distinct(), "token", "left_semi")
    asked = near.join(places, "line")
    order = [F.struct(*(F.col(f"{side}.{c}") for c in ("doc", "number", "line"))) for side in "ab"]
    others = asking.alias("a").join(asked.alias("b"), (F.col("a.token") == F.col("b.token")) & (order[1] < order[0])
                                    & matchable("a", "b", similarity, BITS) & similar("a", "b"), "left_semi")
    later = stored(settled.union(others.select("line").distinct())).withColumn("later", F.lit(True))
    origin = lines.select("line", F.col("doc").alias("first_doc"), F.col("number").alias("first_number"))
    return (found.join(origin, "line").join(later, "line", "left")
            .where("later or doc > first_doc or number > first_number or (doc is not null and first_doc is null)")
            .select("doc", "text_key", "number"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, count: str | None = "lines_removed",
                           block: int = BLOCK) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their number in the column ``count``, if named.

    The first of each set of similar lines stays.  Other lines, other columns
    and null texts are unchanged; a text whose every line repeats becomes empty.
    """
    gone = (repeated_lines(docs, similarity, block).groupBy("doc", "text_key")
            .agg(F.collect_set("number").alias("_gone")))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone["_gone"], i))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc"]) & (F.xxhash64(docs["text"]) == gone["text_key"]), "left")
    text = F.when(gone["_gone"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
    removed = [F.coalesce(F.array_size(gone["_gone"]), F.lit(0)).alias(count)] if count else []
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns if c != count], *removed)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return (without_repeated_lines(read(spark, data_dir, "documents"))
            .select("doc_id", "lines_removed", "text"))
