"""Session helpers: building a session and finding the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "concordat",
                  extra: dict | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass the cluster's master and a shuffle partition count sized to the data;
    the checkpoint folder is then expected in ``spark.checkpoint.dir``. ``driver_memory`` only
    takes effect when this call starts the JVM (in local mode it is all the memory there is).
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # checkpoint files of tables a session no longer references are removed by Spark
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh folder is made and set as the checkpoint
    directory. On a cluster that folder would be out of the executors' reach, so an error is raised.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="concordat-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the jobs that run pandas code there).

    Zips the installed package once per session and adds it like ``--py-files`` would; a cluster
    that installs the package on every node does not need it, and it does no harm there.
    """
    key = "spark.concordat.shipped"
    if spark.conf.get(key, "false") == "true":
        return
    import concordat
    import zipfile

    root = os.path.dirname(os.path.abspath(concordat.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="concordat-pkg-"), "concordat.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(key, "true")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if "://" not in base and base.startswith("/"):
        os.makedirs(base, exist_ok=True)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
