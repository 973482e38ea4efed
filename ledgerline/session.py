"""Session helpers: building a session for scripts and locating shared storage.

Jobs that write tables (cleaned features, quarantine rows, model files,
streaming checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. On a local session without that setting a fresh
scratch folder is made once per process; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}
_SHIPPED: set[str] = set()


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling, the web UI
    off, and Arrow for pandas transfer. ``master`` and ``shuffle_partitions``
    are only applied when given, so a cluster's own defaults win otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``; every run writes to its own folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/ledgerline/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerline`` importable in Python workers of a local session.

    Operators that run Python inside tasks call this first. On a local master
    the package is zipped once per application and added with ``addPyFile``;
    on a cluster it is expected to be deployed with the job (``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    import zipfile
    from pathlib import Path

    root = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="ledgerline-pyfiles-")) / "ledgerline.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for path in root.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("ledgerline") / path.relative_to(root))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
