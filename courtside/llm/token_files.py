"""Token ids of a corpus as ORC files: one long sequence that can be read from any place or by document.

ORC stores integers in run-length encoding, in stripes that tasks read side
by side.  Files are in the order of document ids; each row knows how many ids
lie before it in its file, and a small table beside the files how many lie
before each file.  A reader that wants a span of ids or certain documents
skips other files, stripes and row groups by their statistics and Bloom
filters.
"""

from __future__ import annotations

import os
import zlib
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import read
from courtside.llm.tokens import piece_tokenizer, small_batches
from courtside.session import fresh_dir

ROWS = "file int, doc_id long, before long, n_tokens long, ids array<int>"
FILES = "file int, first long, n_tokens long"
ORC = {
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "compression": "zstd",
}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                 keeps_spaces: bool = True) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to the new folder ``folder``.

    ``docs`` has ``doc_id`` and ``text``.  Null texts count as empty, so they
    hold the end id alone.  Null ids come first and rows that repeat an id
    follow each other, in an order that depends on their texts only.
    """
    def encode(batches):
        pieces, file, before = piece_tokenizer(tokenizer, keeps_spaces), TaskContext.get().partitionId(), 0
        for b in small_batches(batches):
            ids = [np.append(x, end_id).astype(np.int32) for x in pieces.texts_ids(b.column(1))]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([*ids, np.zeros(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), file, np.int32)), b.column(0), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends)), lists], ["file", "doc_id", "before", "n_tokens", "ids"])
            before += int(ends[-1])

    keys = ["doc_id", "_tie"]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text"))
    ordered.mapInArrow(encode, ROWS).write.options(**ORC).orc(f"{folder}/ids")
    files = (docs.sparkSession.read.schema(ROWS).orc(f"{folder}/ids")
             .groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")))
    first = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")  # one row per file
    files.select("file", first.alias("first"), "n_tokens").coalesce(1).write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str, documents: list[int] | None = None,
                span: tuple[int, int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, of some, or of those that meet a span of ids.

    ``start`` counts the ids of all documents before this one.  ``span`` gives
    the first id wanted and the one behind the last.
    """
    rows = spark.read.schema(ROWS).orc(f"{folder}/ids")
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    if documents is not None:
        rows = rows.where(F.col("doc_id").isin(documents))
    if span is not None:
        low, high = span
        files = files.where((F.col("first") < high) & (F.col("first") + F.col("n_tokens") > low))
        near = files.select("file", "first").collect()  # the files that hold the span
        inside = [(F.col("file") == file) & (F.col("before") < high - first)
                  & (F.col("before") + F.col("n_tokens") > low - first) for file, first in near]
        rows = rows.where(reduce(or_, inside, F.lit(False)))
    return (rows.join(F.broadcast(files.select("file", "first")), "file")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"))


def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
    ends = 4 * (ids.offsets.to_numpy() - ids.offsets[0].as_py())
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def token_archive(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and list what the files hold: place, size and checksum of each."""
    folder = fresh_dir(spark, "token_files")
    write_tokens(read(spark, data_dir, "documents"), folder,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    checksum = F.arrow_udf(ids_checksum, "long")
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
