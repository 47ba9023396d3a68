"""Main text of web pages: a recurrent network labels every text block in the context of its page."""

from __future__ import annotations

import functools
import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read
from courtside.llm.html_layouts import MAIN, layouts

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template noscript".split())
PATHS, WORDS, SIZE, HIDDEN = 4096, 1024, 16, 16


class Blocks(HTMLParser):
    """Text blocks of a page in order, each with the elements around it.

    A block is the text between two tags that break the flow.  ``found`` holds
    ``(path, text)``; a path names the open elements with their class and id
    words, the eight outermost and the eight innermost ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[str], str]] = []
        self.open: list[tuple[str, list[str]]] = []
        self.count: Counter[str] = Counter()  # open elements per tag
        self.text: list[str] = []
        self.path: list[str] = []
        self.begun = False  # whether the block holds more than white space
        self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.path, text))
        self.text, self.begun = [], False

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == tag == "p":
                self.open.pop()
                self.count[tag] -= 1
        if tag in VOID:
            return
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += value.lower().replace("-", " ").replace("_", " ").split()[:8]
        self.silent += tag in SILENT
        self.open.append((tag, names))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        while self.count[tag]:
            name, _ = self.open.pop()
            self.count[name] -= 1
            self.silent -= name in SILENT
            if name == tag:
                break

    def handle_data(self, data):
        if self.silent or not data:
            return
        if not self.begun:
            self.begun = not data.isspace()
            around = self.open if len(self.open) <= 16 else self.open[:8] + self.open[-8:]
            self.path = [name for _, names in around for name in names]
        self.text.append(data)


def blocks(html: str | None) -> list[tuple[list[str], str]]:
    """``(path, text)`` of every text block; broken markup gives what can be read."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


@functools.lru_cache(100_000)
def path_bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % PATHS


def features(page: list[tuple[list[str], str]]) -> list[tuple[list[int], list[int], float]]:
    """Hashed path names, distinct hashed words and length of each block."""
    return [([path_bucket(n) for n in path],
             [zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in set(text.lower().split())],
             min(2.0, np.log1p(len(text)) / 4)) for path, text in page]


def padded(pages: list) -> tuple[np.ndarray, ...]:
    """Bags of path and word buckets, lengths and mask, one row per page and column per block."""
    n, steps = len(pages), max(map(len, pages))
    mask, size = np.zeros((n, steps), bool), np.zeros((n, steps, 1))
    for i, p in enumerate(pages):
        mask[i, :len(p)] = True
        size[i, :len(p), 0] = [block[2] for block in p]
    bags = []
    for part in (0, 1):
        each = [block[part] for p in pages for block in p]
        cells = np.repeat(np.flatnonzero(mask), [len(b) for b in each])
        bags.append((cells, np.fromiter(itertools.chain.from_iterable(each), np.int64, len(cells))))
    return bags[0], bags[1], size, mask


def squash(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockTagger:
    """A bidirectional LSTM over a page's blocks, with learned vectors for paths and words."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = 2 * SIZE + 1
        self.w = {"paths": rng.normal(0, 0.3, (PATHS, SIZE)), "words": rng.normal(0, 0.1, (WORDS, SIZE)),
                  "out": rng.normal(0, 0.1, 2 * HIDDEN + width), "bias": np.zeros(1)}
        for side in ("ahead", "back"):
            self.w[side] = rng.normal(0, 0.15, (width + HIDDEN + 1, 4 * HIDDEN))
            self.w[side][-1, HIDDEN:2 * HIDDEN] = 1

    def inputs(self, paths, words, size):
        cells, parts, counts = size.shape[0] * size.shape[1], [], []
        for (cell, b), name in ((paths, "paths"), (words, "words")):
            many = np.maximum(np.bincount(cell, minlength=cells), 1)[:, None] ** 0.5
            total = np.stack([np.bincount(cell, self.w[name][b, j], cells) for j in range(SIZE)], 1)
            parts.append(total / many)
            counts.append(many)
        x = np.concatenate([*parts, size.reshape(-1, 1)], 1)
        return x.reshape(*size.shape[:2], -1), counts

    def run(self, side, x, mask, trace: dict | None = None):
        """Hidden states of one direction; what a training step needs goes to ``trace``."""
        w, (n, steps, width) = self.w[side], x.shape
        given = x @ w[:width] + w[-1]
        h, c, out = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.zeros((n, steps, HIDDEN))
        for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
            z = given[:, t] + h @ w[width:-1]
            i, f, o = (squash(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[:, t, None]
            new = f * c + i * g
            if trace is not None:
                trace[t] = (i, f, o, g, c, new, h)
            c, h = np.where(m, new, c), np.where(m, o * np.tanh(new), h)
            out[:, t] = h
        return out

    def scores(self, pages: list) -> list[np.ndarray]:
        """Probability that each block is main text, page by page."""
        paths, words, size, mask = padded(pages)
        x, _ = self.inputs(paths, words, size)
        states = np.concatenate([self.run("ahead", x, mask), self.run("back", x, mask), x], 2)
        p = squash(states @ self.w["out"] + self.w["bias"])
        return [p[i, :len(page)] for i, page in enumerate(pages)]

    def gradients(self, pages: list, labels: list) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by back-propagation through both directions."""
        paths, words, size, mask = padded(pages)
        x, many = self.inputs(paths, words, size)
        traces: dict[str, dict] = {"ahead": {}, "back": {}}
        states = np.concatenate([*(self.run(side, x, mask, trace) for side, trace in traces.items()), x], 2)
        truth = np.zeros(mask.shape)
        for i, y in enumerate(labels):
            truth[i, :len(y)] = y
        error = np.where(mask, squash(states @ self.w["out"] + self.w["bias"]) - truth, 0) / mask.sum()
        grads = {"out": np.einsum("nt,ntk->k", error, states), "bias": np.array([error.sum()])}
        back = error[:, :, None] * self.w["out"]
        dx, width = back[:, :, 2 * HIDDEN:].copy(), x.shape[2]
        for s, side in enumerate(("ahead", "back")):
            w, trace, dw = self.w[side], traces[side], np.zeros_like(self.w[side])
            dh, dc = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
            for t in list(trace)[::-1]:
                i, f, o, g, before, new, h = trace[t]
                m = mask[:, t, None]
                dh = dh + back[:, t, s * HIDDEN:(s + 1) * HIDDEN]
                tanh = np.tanh(new)
                dnew = np.where(m, dc + dh * o * (1 - tanh**2), 0)
                dz = np.concatenate([dnew * g * i * (1 - i), dnew * before * f * (1 - f),
                                     np.where(m, dh * tanh, 0) * o * (1 - o), dnew * i * (1 - g**2)], 1)
                dw += np.concatenate([x[:, t], h, np.ones((len(x), 1))], 1).T @ dz
                dx[:, t] += dz @ w[:width].T
                dh = np.where(m, 0, dh) + dz @ w[width:-1].T
                dc = np.where(m, dnew * f, dc)
            grads[side] = dw
        flat = dx.reshape(-1, width)
        for k, ((cell, b), name) in enumerate(((paths, "paths"), (words, "words"))):
            share = flat[cell, k * SIZE:(k + 1) * SIZE] / many[k][cell]
            grads[name] = np.stack([np.bincount(b, share[:, j], len(self.w[name])) for j in range(SIZE)], 1)
        return grads

    def fit(self, pages: list, labels: list, epochs: int = 6, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over batches of pages of similar length."""
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second, step, rng = {k: np.zeros_like(v) for k, v in self.w.items()}, 0, np.random.default_rng(0)
        by_length = np.argsort([len(p) for p in pages], kind="stable")
        cuts = [by_length[i:i + batch] for i in range(0, len(pages), batch)]
        for _ in range(epochs):
            for k in rng.permutation(len(cuts)):
                step += 1
                grads = self.gradients([pages[i] for i in cuts[k]], [labels[i] for i in cuts[k]])
                for name, g in grads.items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.999 * second[name] + 0.001 * g * g
                    self.w[name] = self.w[name] - rate * (first[name] / (1 - 0.9**step)) / (
                        np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)


@functools.cache
def trained_tagger(pages: int = 1500, seed: int = 1) -> BlockTagger:
    """A tagger fitted on generated layouts, where the main text is known."""
    tagger, given, labels = BlockTagger(seed), [], []
    for html in layouts(pages, seed):
        found = blocks(html)
        given.append(features([(path, text.replace(MAIN, "")) for path, text in found]))
        labels.append(np.array([MAIN in text for _, text in found], float))
    tagger.fit(given, labels)
    return tagger


def batches(lengths: dict[int, int], most: int = 32, cells: int = 16_384) -> Iterator[list[int]]:
    """Group pages of similar length, so that few pages or few blocks are padded together."""
    some: list[int] = []
    for i in sorted(lengths, key=lengths.get):
        if some and (len(some) == most or (len(some) + 1) * lengths[i] > cells):
            yield some
            some = []
        some.append(i)
    if some:
        yield some


def extract(pages: DataFrame, tagger: BlockTagger | None = None) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``; all other columns but ``html`` stay.

    Character references are decoded, white space inside a block becomes one
    space, and the blocks labelled as main text are joined by one space.  Null
    or empty html gives an empty text.  A column named ``text`` is replaced.
    """
    tagger = tagger or trained_tagger()
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        out = [""] * len(html)
        for low in range(0, len(html), 256):
            found = {i: blocks(html.iloc[i]) for i in range(low, min(low + 256, len(html)))}
            for some in batches({i: len(page) for i, page in found.items() if page}):
                for i, p in zip(some, tagger.scores([features(found[i]) for i in some])):
                    out[i] = " ".join(text for (_, text), main in zip(found[i], p > 0.5) if main)
        return pd.Series(out)

    return pages.select(*kept, main_text("html").alias("text"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
