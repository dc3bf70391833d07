"""Session set-up and the shared work folder.

All jobs assume the session time zone is UTC: message timestamps are UTC
instants and every calendar day or minute the jobs report is a UTC one.
The helpers below never change settings on a session they did not build,
except where a job needs a folder and the session names none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "clickyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); jobs that cut lineage or keep streaming state write below it,
    so on a cluster it must be visible to every executor.  Only a local-mode
    session, where driver and executors share one machine, falls back to a
    fresh local folder when none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the driver and executors")
        import tempfile
        root = tempfile.mkdtemp(prefix="clickyard-work-")
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the work root if not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run pandas functions on executors (the streaming state
    functions) need it there; this does what ``--py-files`` does, once per
    session, with an archive built on the driver and distributed by Spark.
    """
    import os
    import shutil
    import tempfile

    import clickyard

    sc = spark.sparkContext
    if getattr(sc, "_clickyard_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(clickyard.__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="clickyard-py-"), "clickyard"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="clickyard")
    sc.addPyFile(archive)
    sc._clickyard_shipped = True
