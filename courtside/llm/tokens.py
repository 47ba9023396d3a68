"""Exact token counts and ids at the speed of a dictionary: each distinct word is encoded once."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read, stored
from courtside.session import fresh_dir


#: A letter with an ASCII symbol behind it; no token holds both.  Only letters
#: that stay letters when a tokenizer normalises them: others, such as a dotted
#: capital I, turn into a letter and a mark, and a mark may join the symbol.
WORD_END = (r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}\x{388}-\x{3f5}\x{400}-\x{481}"
            r"\x{48a}-\x{52f}])([!-&(-/:-@\[-`{-~])")
#: A single line break between other characters is a token of its own.
LINE_END = r"([!-~])\n([!-~])"
#: A space next to other white space: the tokenizer may join the run.
WIDE_SPACE = r" [\s\x{b}\x{1c}-\x{1f}\x{85}\p{Z}]|[\s\x{b}\x{1c}-\x{1f}\x{85}\p{Z}] "
#: The special token that both supported vocabularies hold.
END = "<|endoftext|>"


class PieceTokenizer:
    """Encodes texts piece by piece, with the ids that the whole text would get.

    Texts are cut in front of single spaces and between words and symbols.  No
    token of the supported vocabularies spans such a place, so the ids of a
    text are its pieces' ids in a row.  Ids of pieces seen before are kept (up
    to ``limit`` pieces).  ``keeps_spaces`` tells whether a space belongs to
    the word behind it (byte-level vocabularies) or is dropped.
    """

    def __init__(self, path: str, keeps_spaces: bool, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder, self.space, self.limit = Tokenizer.from_file(path), keeps_spaces, limit
        self.cut = "\x1f" if keeps_spaces else " "
        self.end = self.encoder.token_to_id(END)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.encoder.encode_batch(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and ids of pieces.  Many are encoded as one text, with a special token between them."""
        if any("<|" in p for p in pieces):
            ids = self.encode(pieces)
            return np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], np.uint32)
        joined = [END.join(pieces[i:i + 256]) + END for i in range(0, len(pieces), 256)]
        ids = np.concatenate([np.array(e.ids, np.uint32)
                              for e in self.encoder.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.end)
        return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each distinct piece stand in the kept ids; new pieces are encoded first."""
        new = [p for p in pieces if p not in self.known]
        if new and len(self.known) + len(new) > self.limit and self.known:
            self._forget()
            new = pieces
        if new:
            lengths, ids = self._encode_pieces(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def pieces(self, texts: pa.Array):
        """``(offsets, place, odd)``: the kept pieces of each text; odd texts need ``encode``.

        A text is odd if it may hold special tokens or, where spaces matter,
        if a space has other white space beside it.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring(texts, "<|")
        if self.space:
            odd = pc.or_(odd, pc.or_(pc.match_substring(texts, self.cut), pc.match_substring_regex(texts, WIDE_SPACE)))
            texts = pc.replace_substring_regex(texts, LINE_END, f"\\1{self.cut}\n{self.cut}\\2")
            texts = pc.replace_substring(texts, " ", self.cut + " ")
        else:
            texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        lists = pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, rf"\1{self.cut}\2"), self.cut)
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        return offsets, place, odd.to_numpy(zero_copy_only=False)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        offsets, place, odd = self.pieces(texts)
        out = np.add.reduceat(np.diff(self.starts)[place], offsets[:-1])
        for i in np.flatnonzero(odd):
            out[i] = len(self.encode([texts[int(i)].as_py()])[0])
        return out

    def texts_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if not len(texts):
            return
        offsets, place, odd = self.pieces(texts)
        lengths = np.diff(self.starts)[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        for i in range(len(texts)):
            if odd[i]:
                yield np.array(self.encode([texts[i].as_py()])[0], np.uint32)
                continue
            a, b = offsets[i], offsets[i + 1]
            shift = np.repeat(self.starts[place[a:b]] - ends[a:b], lengths[a:b])
            yield self.ids[shift + np.arange(ends[a], ends[b])]


@lru_cache(maxsize=2)
def piece_tokenizer(path: str, keeps_spaces: bool) -> PieceTokenizer:
    """The tokenizer of this worker process, which keeps its pieces from task to task."""
    return PieceTokenizer(path, keeps_spaces)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the pieces of one stay small in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def file_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None,
                 keeps_spaces: bool = True) -> DataFrame:
    """Tokens of every text, encoding only texts that no earlier run has counted.

    ``cache`` is a folder of counts keyed by content digest, one subfolder per
    tokenizer file (by digest, so a changed vocabulary starts anew).  Without
    it a new cache is made under the session's shared folder.  Copies of a
    text are encoded once: one owner per missing digest is picked, and only
    the owners' texts travel.  Returns ``doc_id, digest, n_bytes, n_tokens``
    with a row per input row; a null text counts as empty.
    """
    spark = docs.sparkSession
    folder = f"{cache or fresh_dir(spark, 'token_counts')}/tokenizer={file_digest(tokenizer)}"
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))
    schema = "digest binary, n_tokens long"
    # An empty append makes the folder exist, so that the first run reads an empty cache.
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    keys = stored(docs.select("doc_id", digest.alias("digest"),
                              F.octet_length(text).cast("long").alias("n_bytes")))
    misses = (keys.groupBy("digest").agg(F.min("doc_id").alias("owner"))
              .join(spark.read.schema(schema).parquet(folder), "digest", "left_anti"))
    texts = docs.select("doc_id", text.alias("text"))
    owned = (misses.join(texts, misses["owner"].eqNullSafe(texts["doc_id"]))
             .where(digest == F.col("digest")).select("digest", "text"))

    def encode(batches):
        pieces = piece_tokenizer(tokenizer, keeps_spaces)
        for b in small_batches(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(pieces.counts(b.column(1)))],
                                             ["digest", "n_tokens"])

    owned.mapInArrow(encode, schema).write.mode("append").parquet(folder)
    counts = (spark.read.schema(schema).parquet(folder)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return keys.join(counts, "digest").select("doc_id", "digest", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                 limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes a model's window."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read(spark, data_dir, "documents"), path)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
