"""Tables that change as a whole: readers see all of the last finished version, or all of the one before.

Each version is a folder of its own below the root, with a marker file once everything in it is
written. A version can hold several tables that belong together.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roomwise.sources.batch_log import exists, mark, numbers

_MARKER = "_COMPLETE"


def write_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Write the tables as the newest version and return its number."""
    version = max([time.time_ns() // 1000, *(n + 1 for n in numbers(spark, root, "version"))])
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/version={version}/{name}")
    mark(spark, f"{root}/version={version}/{_MARKER}")
    return version


def current_version(spark: SparkSession, root: str) -> int:
    """The newest finished version. Pass it to several reads to have them agree."""
    for version in reversed(numbers(spark, root, "version")):
        if exists(spark, f"{root}/version={version}/{_MARKER}"):
            return version
    raise FileNotFoundError(f"no finished version in {root}")


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """One table of a version, by default of the newest."""
    return spark.read.parquet(f"{root}/version={current_version(spark, root) if version is None else version}/{name}")
