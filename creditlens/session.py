"""Spark session helpers and the shared working folder.

Jobs that store intermediate tables (checkpoints, feature matrices, runs)
write them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be on shared storage so that any executor can read what another
wrote. Only when that setting is absent (a laptop, a unit test) a fresh
local folder is created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_WORK_KEY = "creditlens.work.dir"
_shipped: set[str] = set()


def local_session(app_name: str = "creditlens", cores: str = "*",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A local session sized for tests and single-machine runs (UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder this library writes its tables under.

    Taken from ``spark.checkpoint.dir``, without which a cluster is refused;
    with a local master a new local folder is made once per session and also registered as the
    checkpoint directory, as tests and local runs need.
    """
    known = spark.conf.get(_WORK_KEY, None)
    if known:
        return known
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="creditlens-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/") + "/creditlens"
    spark.conf.set(_WORK_KEY, root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scoring_tasks(spark: SparkSession) -> int:
    """Tasks to deal rows to before many trees score them: a few for each core.

    Such rows are small but take long, so their bytes say too little about the number of tasks.
    """
    return 3 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 3)


def ship_package() -> None:
    """Sends this package to the Python workers of the running application, once.

    Spark serves the archive to every executor, so no node needs it installed.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="creditlens-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
