"""Session helpers: building a session, shared work folders, shipping the package."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHIPPED_LOCK = threading.Lock()
_ROOT_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "coastharm",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins from measured sizes and splits skewed
    partitions, which matters because one station holds a large share of
    rows.  Arrow batches into Python tasks are capped at 64 MB, since the
    workbook scans carry whole files as binary cells.  ANSI mode stays on;
    the code uses ``try_*`` functions where input can be malformed.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, exports and streaming checkpoints below
    it, so that every executor sees the same files.  The setting is read from
    the session; only a local-mode session without one gets a fresh folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks) may leave the setting
        # unset; there every task shares the local disk, so a fresh folder of
        # this run serves.  Cluster sessions must name a shared folder.
        with _ROOT_LOCK:
            root = spark.sparkContext.getCheckpointDir()
            if not root:
                root = tempfile.mkdtemp(prefix="coastharm-checkpoints-")
                spark.sparkContext.setCheckpointDir(root)
                root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a session setting another value for the enclosed steps."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/coastharm-work/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's file functions accept the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Python code inside ``mapInPandas`` / ``applyInPandas`` imports
    ``coastharm`` on the executors.  The package is zipped once per
    application and added with ``addPyFile``, which distributes it through
    Spark's own file server.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIPPED_LOCK:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = local_path(work_dir(spark, "pyfiles"))
        if "://" in target:
            # A remote checkpoint root: rely on the package being installed on
            # the executors, as cluster deployments do.
            _SHIPPED.add(app)
            return
        os.makedirs(target, exist_ok=True)
        archive = os.path.join(target, "coastharm.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for fname in files:
                    if fname.endswith(".py") or fname.endswith(".sql"):
                        full = os.path.join(base, fname)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(app)
