"""File-system helpers over the Hadoop ``FileSystem`` API.

Going through Hadoop rather than :mod:`os` keeps every path usable on the
cluster's shared file system (HDFS, object stores) as well as locally.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class MissingWorkDirError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the entries matching a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().getName()) for s in statuses)


def glob_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding the entries matching a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().getParent().getName()) for s in statuses)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is no such file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small file in the place of the one at ``path``, if any.

    Readers find the old text or the new one, whole.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, target = _fs_and_path(spark, path)
    _, written = _fs_and_path(spark, f"{path}-{uuid.uuid4().hex}")
    stream = fs.create(written, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE")
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(written, target, options)


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Jobs keep their checkpoints, landing folders and outputs below it, so a
    lost executor or a restarted driver finds them again.  The setting is
    ``spark.checkpoint.dir``, or the folder set by
    ``SparkContext.setCheckpointDir``.  Only a session that runs in one local
    process gets a new temporary folder where both are unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingWorkDirError(
            "set spark.checkpoint.dir to a folder on the cluster's shared file system"
        )
    return root.rstrip("/")


def ensure_spark_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below :func:`work_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never used before."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{work_root(spark)}/stopwise/{safe}-{uuid.uuid4().hex}"


def complete_ids(spark: SparkSession, root: str, key: str) -> list[int]:
    """Ids of the ``key=N`` folders under ``root`` whose write finished."""
    names = glob_parent_names(spark, f"{root}/{key}=*/{SUCCESS_MARKER}")
    prefix = f"{key}="
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def all_ids(spark: SparkSession, root: str, key: str) -> list[int]:
    """Ids of all ``key=N`` folders under ``root``, finished or not."""
    names = glob_names(spark, f"{root}/{key}=*")
    prefix = f"{key}="
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))
