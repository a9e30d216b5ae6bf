"""Where jobs keep durable state: checkpoints, published tables, stream progress.

All of it lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor or a restarted driver sees it.
Only when that setting is absent in a local session is a folder under the
session's warehouse used instead; on a cluster its absence is an error,
because each executor would otherwise write to a disk of its own.

Stored tables are written as numbered versions, ``<folder>/v=<number>``,
numbers increasing. A version counts once Spark's job commit has written its ``_SUCCESS``
marker; readers take the newest such version. A job stopped half way leaves
an uncommitted folder that nobody reads, and nothing is ever overwritten in
place, so readers never see a half-written table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    ``spark.checkpoint.dir`` when the cluster sets it; otherwise a checkpoint
    folder already set on the context; otherwise, in a local session only,
    ``_checkpoints`` under the session warehouse, which then also becomes the
    context's checkpoint folder. The setting is a core configuration, so it is
    only read here, never changed.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the stored state layout. A streaming checkpoint cannot be resumed by a
# query whose sources or stateful operators changed, so changing a stateful job's
# plan comes with a new version, and its state starts afresh in a new folder.
STATE_VERSION = 5


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs, so a restart resumes its own state."""
    key = hashlib.sha1("\x00".join([f"state-v{STATE_VERSION}", *inputs]).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/canvass/{job}/{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Committed versions in ``folder``: version number -> its path."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found[int(name[2:])] = f"{folder}/{name}"
    return dict(sorted(found.items()))


def partition_folders(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Folders of a table written by ``column``: value -> path. Values must be plain text such as dates."""
    hpath, fs = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return {name.split("=", 1)[1]: f"{folder}/{name}" for name in names if name.startswith(f"{column}=")}


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    versions = committed_versions(spark, folder)
    return versions[max(versions)] if versions else None


def next_version_path(spark: SparkSession, folder: str) -> str:
    """A fresh version folder, numbered after every folder present (committed or not).

    Numbers are milliseconds since the epoch times 1000 plus a random suffix,
    so two writers racing for the same table never pick the same folder, and
    later versions still sort after earlier ones.
    """
    import random
    import time

    hpath, fs = _fs(spark, folder)
    taken = [0]
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                taken.append(int(name[2:]))
    number = max(max(taken) + 1, int(time.time() * 1000) * 1000 + random.randrange(1000))
    return f"{folder}/v={number:019d}"


def write_version(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a stored table and return its path."""
    path = next_version_path(df.sparkSession, folder)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Newest committed version of a stored table, or an empty table of ``schema``."""
    path = latest_version_path(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def session_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared storage that goes when the session ends."""
    path = f"{storage_root(spark)}/canvass/{name}/{uuid.uuid4().hex}"
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared storage and read it back.

    Used where several branches of one job consume the same expensive
    intermediate: it is computed once (unlike a reliable ``checkpoint()``,
    which runs its input twice), and the read-back has no lineage to replay
    after an executor loss. The folder goes when the session ends, or earlier
    with ``unstage``.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/canvass/staging/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    hpath, fs = _fs(spark, path)
    fs.deleteOnExit(hpath)
    _staged.add(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.staged_path = path
    return out


# Folders that this process staged and has not removed yet.
_staged: set[str] = set()


def unstage(df: DataFrame) -> None:
    """Remove the folder behind a DataFrame returned by ``stage``, once nothing reads it any more."""
    path = df.staged_path
    if path in _staged:
        hpath, fs = _fs(df.sparkSession, path)
        fs.delete(hpath, True)
        _staged.discard(path)
