"""Named, all-or-nothing Parquet checkpoints.

A checkpoint ``name`` under ``root`` is a folder of versions::

    root/name/v-0000000001-<id>/part-*.parquet, _SUCCESS
    root/name/v-0000000002-<id>/...

Each write goes to a new version folder. Spark's output committer writes
``_SUCCESS`` only after every task has committed, so a version is complete
exactly when that marker exists. Readers take the newest complete version.
A write that dies half-way leaves an incomplete version that nobody reads:
the previous copy stays current, and nothing is ever a mix of the two.
Older versions are kept until :func:`superseded_versions` is used to find
them for clean-up by whoever owns the folder.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import fs

log = logging.getLogger(__name__)

_VERSION = re.compile(r"^v-(\d{10})-([0-9a-f]+)$")


def _versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    out = []
    for name in fs.list_names(spark, location):
        m = _VERSION.match(name)
        if m:
            out.append((int(m.group(1)), name))
    return sorted(out)


def latest_complete(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a checkpoint, or None."""
    return latest_marked(spark, f"{root}/{name}", "_SUCCESS")


def is_complete(spark: SparkSession, root: str, name: str) -> bool:
    return latest_complete(spark, root, name) is not None


def write_checkpoint(df: DataFrame, root: str, name: str,
                     partition_by: list[str] | None = None) -> str:
    """Store ``df`` as the new current version of checkpoint ``name``.

    Rows, repeats, NULLs, column names and column order are kept as they are.
    Returns the version path written.
    """
    spark = df.sparkSession
    path = new_version_dir(spark, f"{root}/{name}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("checkpoint %s stored at %s", name, path)
    return path


def read_checkpoint(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version of ``name`` as a DataFrame, or None."""
    path = latest_complete(spark, root, name)
    if path is None:
        return None
    return spark.read.parquet(path)


def superseded_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of versions older than the current one (safe to remove)."""
    return older_versions(spark, f"{root}/{name}", "_SUCCESS")


def older_versions(spark: SparkSession, location: str, marker: str) -> list[str]:
    """Version folders under ``location`` before the newest one that holds ``marker``."""
    current = latest_marked(spark, location, marker)
    paths = [f"{location}/{version}" for _, version in _versions(spark, location)]
    return paths[:paths.index(current)] if current else []


def new_version_dir(spark: SparkSession, location: str) -> str:
    """Path for the next version folder under ``location`` (not created)."""
    versions = _versions(spark, location)
    seq = versions[-1][0] + 1 if versions else 1
    return f"{location}/v-{seq:010d}-{uuid.uuid4().hex[:12]}"


def latest_marked(spark: SparkSession, location: str, marker: str) -> str | None:
    """Newest version folder under ``location`` that holds ``marker``."""
    for _, version in reversed(_versions(spark, location)):
        path = f"{location}/{version}"
        if fs.exists(spark, f"{path}/{marker}"):
            return path
    return None
