"""Session setup shared by every job.

`build_session` creates a session for local runs and tests; `configure` applies
the few runtime settings the jobs rely on to a session someone else created.
`work_dir` hands out fresh folders for tables and stream checkpoints under the
session's checkpoint directory, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings every job expects. Times are read and written as UTC, and the
# legacy Java charsets stay enabled so that EUC-KR text can be decoded.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and make sure a checkpoint folder exists."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lakeshore") -> SparkSession:
    """A session for local runs: UI off, few shuffle partitions, runtime settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this comes from ``spark.checkpoint.dir`` and is shared storage.
    Where nothing is set, a folder on Hadoop's default file system is made, which
    is the cluster's own storage, or the local disk of a local run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        folder = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/lakeshore-{uuid.uuid4().hex[:12]}")
        configured = folder.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Folders handed out by `work_dir` in this process, by session application.
_WORK_DIRS: dict[str, list[str]] = {}


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one job's tables and checkpoints."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _WORK_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def _delete(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True))


def remove_work_dir(spark: SparkSession, path: str) -> bool:
    """Delete one folder, if `work_dir` handed it out in this session. Tells whether it did."""
    name = path.rstrip("/").rpartition("/")[2]
    own = _WORK_DIRS.get(spark.sparkContext.applicationId, [])
    known = next((p for p in own if p.rpartition("/")[2] == name), None)
    if known is None:
        return False
    own.remove(known)
    return _delete(spark, known)


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the folders that `work_dir` handed out in this session, once their tables are no longer read.

    Returns how many were deleted. Results that still read them must have been written elsewhere.
    """
    return sum(_delete(spark, path) for path in _WORK_DIRS.pop(spark.sparkContext.applicationId, []))
