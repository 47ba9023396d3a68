"""WARC archives: write pages, turn whole-file gzip streams into one member per record, read back."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read, stored
from courtside.session import fresh_dir
from courtside.sources.storage import arrow_uri, located

SMALLEST_REVISIT = 100
CHUNK = 1 << 20


def roles(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose payload an earlier page already holds.

    Payloads under 100 bytes are always stored.  Pages without an id are too.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    small = stored(pages.select("page_id", F.sha2(html, 256).alias("digest"),
                                F.length(html).alias("size")))
    first = (small.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (small.join(first, "digest").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def record(page_id, url, html, refers_to, date: str) -> bytes:
    """One WARC/1.1 record: a response with its HTTP payload, or a revisit without one."""
    payload = (html or "").encode()
    kind = "response" if pd.isna(refers_to) else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}",
            f"WARC-Record-ID: <urn:page:{'' if pd.isna(page_id) else int(page_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            f"WARC-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{int(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(raw: bytes) -> dict[str, str]:
    """Header fields of a record, names in lower case."""
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split a plain WARC stream into ``(headers, whole record)``, holding one record at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            fields = headers(bytes(held[at:end]))
            stop = end + 8 + int(fields["content-length"])
            if stop > len(held):
                break
            yield fields, bytes(held[at:stop])
            at = stop
        del held[:at]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflated(source) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or many members, in pieces."""
    unpack = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield unpack.decompress(data, CHUNK)
            while unpack.unconsumed_tail:
                yield unpack.decompress(unpack.unconsumed_tail, CHUNK)
            data = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)
    if (rest := unpack.flush()):
        yield rest


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on any storage that executors share."""
    system, path = fs.FileSystem.from_uri(arrow_uri(folder))
    system.create_dir(path, recursive=True)
    return system, path


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages as whole-file gzip archives, one per task; returns their names as ``archive``.

    ``pages`` has ``page_id, url, html, refers_to``.  A repeated attempt of a
    task writes a file of its own, and only finished ones are named in the
    result.
    """
    folder = located(pages.sparkSession, folder)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames):
        system, path = open_folder(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        pack, count = zlib.compressobj(1, wbits=31), 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    out.write(pack.compress(record(*row, date)))
                    count += 1
            out.write(pack.flush())
        if count:
            yield pd.DataFrame({"archive": [name]})

    columns = pages.select("page_id", "url", "html", "refers_to")
    return stored(columns.mapInPandas(write, "archive string"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives with one gzip member per record, and index them.

    A whole-file stream can only be read from its start.  Each archive is
    inflated once, in pieces; every record becomes a member of a new archive
    beside it, and a sidecar ``<name>.idx`` lists ``offset length record-id``,
    so that any record can be read alone.  Returns the new archives' names.
    """
    folder = located(archives.sparkSession, folder)

    def rewrite(frames):
        system, path = open_folder(folder)
        for frame in frames:
            for old in frame["archive"]:
                new, at, lines = f"records-{uuid.uuid4().hex}.warc.gz", 0, []
                with (system.open_input_stream(f"{path}/{old}", compression=None) as source,
                      system.open_output_stream(f"{path}/{new}", compression=None) as out,
                      system.open_output_stream(f"{path}/{new}.idx", compression=None) as index):
                    for fields, raw in records(inflated(source)):
                        pack = zlib.compressobj(6, wbits=31)
                        member = pack.compress(raw) + pack.flush()
                        out.write(member)
                        index.write(f"{at} {len(member)} {fields['warc-record-id']}\n".encode())
                        at += len(member)
                yield pd.DataFrame({"archive": [new]})

    spread = archives.repartition(max(1, archives.count()), "archive")
    return stored(spread.mapInPandas(rewrite, "archive string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read indexed archives record by record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, html``.  Size and digest of a response are measured on its payload; a
    revisit has those of the payload that it refers to, and no html.
    """
    folder = located(archives.sparkSession, folder)
    number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string, html string")

    def parse(member: bytes):
        raw = zlib.decompress(member, 31)
        head, _, block = raw.partition(b"\r\n\r\n")
        fields = headers(head)
        payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        kept = fields["warc-type"] == "response"
        digest = hashlib.sha256(payload).hexdigest()
        said = fields["warc-payload-digest"].removeprefix("sha256:")
        if kept and digest != said:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        return (number(fields["warc-record-id"]), len(payload) if kept else int(fields["warc-payload-length"]),
                said, fields["warc-type"], number(fields.get("warc-refers-to")),
                fields.get("warc-target-uri"), payload.decode() if kept else None)

    def load(frames):
        system, path = open_folder(folder)
        names = [f.strip().split(" ")[0] for f in schema.split(",")]
        for frame in frames:
            for name in frame["archive"]:
                with (system.open_input_stream(f"{path}/{name}.idx", compression=None) as index,
                      system.open_input_stream(f"{path}/{name}", compression=None) as source):
                    rows = []
                    for line in index.read().decode().splitlines():
                        rows.append(parse(source.read(int(line.split(" ")[1]))))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64", "page_id": "Int64"})
                            rows = []
                    yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64", "page_id": "Int64"})

    return archives.repartition(max(1, archives.count()), "archive").mapInPandas(load, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` under ``folder`` in record-wise gzip and read every record back.

    Null html is an empty payload.  Of equal payloads of 100 bytes or more only
    the one with the smallest ``page_id`` is stored; the others refer to it.
    """
    folder = located(pages.sparkSession, folder)
    repeats = roles(pages).withColumnRenamed("page_id", "_page")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select("page_id", "url", "html")
    with_role = given.join(repeats, (given["page_id"] == repeats["_page"])
                           & (F.sha2(html, 256) == repeats["digest"]), "left")
    return read_archives(normalise(write_archives(with_role, folder), folder), folder)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawled page to WARC archives and list the records found in them."""
    found = archive_pages(read(spark, data_dir, "pages"), fresh_dir(spark, "warc"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
