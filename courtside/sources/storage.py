"""Versioned outputs: replace a table set without deleting or exposing a partial write.

A publication lives under ``base``.  Each run writes its tables into a new
folder ``base/_v/<version>`` and then appends one row to the commit log
``base/_commits`` (a small Parquet table written by Spark, whose files
appear only when the write job commits).  Readers resolve the newest
committed version, so a run that stops half way is never visible and a
rerun simply commits a newer, complete version.  Older versions are left in
place for the owner of the storage to expire.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
VERSIONS = "_v"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/{VERSIONS}/{version}"


def commit(spark: SparkSession, base: str, version: str, note: str = "") -> None:
    """Make ``version`` the current one by appending it to the commit log."""
    row = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)]
    log = spark.createDataFrame(row, "version string, committed_at timestamp_ntz, note string")
    log.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{COMMITS}")


def committed_versions(spark: SparkSession, base: str) -> DataFrame | None:
    """The commit log of ``base``, or None before the first commit."""
    try:
        return spark.read.parquet(f"{base.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version of ``base``."""
    log = committed_versions(spark, base)
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def current_path(spark: SparkSession, base: str) -> str:
    """Folder of the newest committed version; raises when nothing is committed."""
    v = current_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"nothing committed under {base}")
    return version_path(base, v)


def publish(spark: SparkSession, base: str, tables: dict[str, DataFrame], fmt: str = "parquet",
            note: str = "", **options: str) -> str:
    """Write ``tables`` as a new version of ``base`` and commit it; return its folder."""
    version = new_version()
    path = version_path(base, version)
    for name, df in tables.items():
        df.write.format(fmt).options(**options).save(f"{path}/{name}")
    commit(spark, base, version, note)
    return path


def current_note(spark: SparkSession, base: str) -> str | None:
    """The note committed with the newest version of ``base``."""
    log = committed_versions(spark, base)
    if log is None:
        return None
    row = log.orderBy(F.desc("version")).select("note").first()
    return None if row is None else row["note"]


def located(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system where Spark keeps it.

    For code that opens files itself: a path without a scheme means Spark's
    default file system, not the local disk.  Spark tells by a small table.
    """
    if "://" in folder:
        return folder
    mark = f"{folder}/_location"
    spark.range(1).write.mode("append").parquet(mark)
    return spark.read.parquet(mark).inputFiles()[0].rpartition("/_location/")[0]


def arrow_uri(uri: str) -> str:
    """The same place as Arrow names it: it knows S3 by one scheme only."""
    scheme, _, rest = uri.partition("://")
    return f"s3://{rest}" if scheme in ("s3a", "s3n") else uri


def add_entry(rows: DataFrame, folder: str, name: str) -> None:
    """Add a few rows to a growing table as one file that appears whole.

    Every entry has a folder of its own under ``folder``, so jobs and threads
    can add entries side by side.
    """
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def entries(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows that ``add_entry`` has put under ``folder``; none before the first."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
