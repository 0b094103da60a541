"""Session settings and the shared work folder.

Every job in this package runs on a caller-supplied ``SparkSession``. The
settings below are the ones the jobs rely on: UTC session time, adaptive
query execution (runtime broadcast decisions from measured sizes, partition
coalescing and skew-join splitting), and ANSI casts.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    # folders are listed by so many tasks; the default is one for each, which takes longer than its listing
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quayside",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    On a cluster, ``spark-submit`` supplies the master and resources; this
    helper is mainly for local runs and tests. The web UI is kept off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables, as Spark names it.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a private temporary folder; on a cluster, where executors and
    the driver share no local disk, the setting is required.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not configured and current:
        configured = current.rstrip("/").rpartition("/")[0]
    if not configured:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="quayside-")
    if not current:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back: it is computed once and survives lost executors."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new catalog database whose tables live in the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = work_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


_SHIPPED: set[tuple[str, str]] = set()
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on the executors (like ``--py-files``).

    Jobs that run Python on executors (Arrow-batched user functions) call
    this once per session. When the package is installed on the cluster
    already, the extra copy is harmless. The zip is built in a temporary folder of
    the driver, from which Spark sends it to the executors. Batches of rows for Python are also
    limited to 16 MB each, unless the session sets a limit, as rows may hold long texts.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(16 << 20))
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="quayside-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for file_name in files:
                if file_name.endswith(".py"):
                    full = os.path.join(folder, file_name)
                    archive.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
