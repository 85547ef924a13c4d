"""Session helpers: the shared work folder and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts and pages can be megabytes long, so Spark's default of 10,000 rows at a time may not fit in a Python worker.
BATCH_ROWS = 500


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and crawl state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, which is then also set as the
    checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="crawlspan-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh, never used location under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``crawlspan`` importable by Python workers (once per application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="crawlspan-pkg-")
    zip_path = os.path.join(zip_dir, "crawlspan.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> None:
    """Send the package to the workers and, unless the session says otherwise, hand them few rows at a time."""
    ship_package(spark)
    if spark.conf.get(_ROWS, None) is None:
        spark.conf.set(_ROWS, str(BATCH_ROWS))
