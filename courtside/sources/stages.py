"""Competition stages: several versions of the input tables, one data folder per stage.

A stage's folder has the layout that every job expects, so a job runs on one
stage by taking its folder as ``data_dir`` and never lists another stage's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.sources.tables import table_path


def stage_dir(root: str, stage: str) -> str:
    """The data folder of ``stage`` under ``root``."""
    return f"{root.rstrip('/')}/{stage}"


def write_stage(tables: dict[str, DataFrame], root: str, stage: str) -> None:
    """Write the tables of one stage into its data folder."""
    for name, df in tables.items():
        df.write.parquet(table_path(stage_dir(root, stage), name))
