"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PACKAGE_ARCHIVE = "strata-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session.

    Tasks that run Python import it by name, which works only where it is
    installed or, as after this call, shipped with the job.
    """
    context = spark.sparkContext
    if any(path.endswith(f"/{PACKAGE_ARCHIVE}") for path in context.listFiles):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="strata-package-")) / PACKAGE_ARCHIVE
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STRATA_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session. Only a local session without one gets a
    fresh folder of its own; a cluster session must be configured with a
    folder every executor can reach.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs")
    folder = tempfile.mkdtemp(prefix="strata-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared checkpoint folder that no earlier run used."""
    return f"{checkpoint_dir(spark)}/strata-work/{label}-{uuid.uuid4().hex[:12]}"
