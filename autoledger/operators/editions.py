"""Stored tables that can be replaced while they are read: one folder for each edition.

A table that is rewritten from its own rows can't be overwritten in place: the rows would be gone
before they were read, or lost if the write failed.  ``replace`` writes the new rows beside the old
ones instead, and readers take the newest edition that was written to its end.  So a failed
write changes nothing, and running it again replaces what it left behind.  Earlier editions stay for
readers that have begun with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

__all__ = ["numbered_folders", "newest", "folder", "read", "replace"]


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """The N of each folder ``<prefix>=N`` below ``path``, and whether a write to it was completed.

    Lists folder names only; empty if ``path`` doesn't exist.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            found[int(name[len(prefix) + 1 :])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def newest(spark: SparkSession, path: str) -> int | None:
    """The number of the newest complete edition, or None.

    Edition 0 is written together with the whole table around it and has no mark of its own.
    """
    return max((n for n, complete in numbered_folders(spark, path, "edition").items() if complete or n == 0), default=None)


def folder(path: str, edition: int) -> str:
    return os.path.join(path, f"edition={edition}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The newest edition; it stays readable after later ones are written."""
    edition = newest(spark, path)
    if edition is None:
        raise FileNotFoundError(f"no complete edition in {path}")
    return spark.read.parquet(folder(path, edition))


def replace(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows``, which may come from the table itself, as its newest edition; read it back."""
    spark = rows.sparkSession
    after = newest(spark, path)
    rows.write.mode("overwrite").parquet(folder(path, 1 if after is None else after + 1))
    return read(spark, path)
