"""Session settings and the shared folder for job outputs.

Jobs that write (count-file folders, snapshots, the parsed-log table,
streaming state) put their files under the cluster's shared folder named by
``spark.checkpoint.dir``. Each run takes a new, uniquely named *output area*
there; sinks replace or remove files only inside areas this process made.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_owned_roots: set[str] = set()
_lock = threading.Lock()


def build_session(app_name: str = "loglens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime and splits skewed join partitions; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop), a new
    folder is made and set; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="loglens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def new_output_area(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared folder, owned by this process."""
    area = _join(shared_dir(spark), "loglens-output", f"{label}-{uuid.uuid4().hex}")
    with _lock:
        _owned_roots.add(area.rstrip("/"))
    return area


def claim(path: str) -> None:
    """Record a path this process has just created, so it may replace it later."""
    with _lock:
        _owned_roots.add(path.rstrip("/"))


def is_owned(path: str) -> bool:
    """True when ``path`` lies in a folder this process made."""
    p = path.rstrip("/")
    with _lock:
        return any(p == r or p.startswith(r + "/") for r in _owned_roots)


def output_path(area: str, *parts: str) -> str:
    """A path inside an output area."""
    return _join(area, *parts)
