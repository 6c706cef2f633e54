"""Session helpers: building a session and finding shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: How many descriptions, and how many whole files, a Python worker gets at a time: either can be long.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    "spark.sql.execution.python.udf.maxRecordsPerBatch": "10",
}


def build_session(app_name: str = "catalog_etl", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume: UTC timestamps, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Descriptions reach tens of KB; smaller Arrow batches keep Python worker memory bounded.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.ui.enabled": "false",
        # Iterative jobs checkpoint every round; drop checkpoint files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from the session's checkpoint setting.

    On a local master with no setting, a fresh temporary folder is created and recorded as the
    session's checkpoint folder. On a cluster the setting is required: a machine-local folder
    would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="catalog-etl-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        # Some sessions refuse runtime changes to core settings; the context already knows the folder.
        pass
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/catalog_etl/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() write under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile passes few rows at a time to Python; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    try:
        for name, rows in SMALL_BATCHES.items():
            spark.conf.set(name, rows)
        yield
    finally:
        for name, rows in before.items():
            spark.conf.set(name, rows)


class FileSystem:
    """Thin access to the Hadoop file system that Spark itself writes through."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._path(path)).isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def remove(self, path: str) -> None:
        """Deletes a folder; only for folders that the caller has just made itself."""
        self._fs.delete(self._path(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(path)))
