"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every entry point relies on: all instants are UTC, Parquet timestamps are stored as
# INT64 microseconds so that time filters are pushed down to the scan.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to a session and make the package importable on
    executors (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """In local mode, send this package to the Python workers once per SparkContext, so the payload
    codec imports there however the application was launched. On a cluster the package is deployed
    with the application (``--py-files`` or an installed wheel), as usual."""
    sc = spark.sparkContext
    if getattr(sc, "_eventide_shipped", False) or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-pyfiles-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._eventide_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, which is then registered as the
    session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    if "://" not in root:
        root = os.path.abspath(root.removeprefix("file:"))
    return f"{root.rstrip('/')}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"
