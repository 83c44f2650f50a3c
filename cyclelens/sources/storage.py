"""Shared storage utilities for checkpoints, scratch folders, small files and commit markers.

Paths go through the Hadoop FileSystem API, so they can refer to local storage, HDFS or an object store.
This module never deletes files.
"""

from __future__ import annotations

import os
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Environment variable that sets the shared folder for local sessions with no checkpoint directory configured.
LOCAL_SCRATCH = "CYCLELENS_LOCAL_SCRATCH"
_FINISHED = "_FINISHED"
_checkpoint_setup_lock = threading.Lock()
_checkpoints = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    For a local session, whose tasks all run on one machine, the variable ``CYCLELENS_LOCAL_SCRATCH`` will do.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder and sc.master.partition("[")[0] == "local":
            folder = os.environ.get(LOCAL_SCRATCH)
        if not folder:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if checkpoint_dir is None or absolute_path(spark, folder) not in checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so it is computed once and survives executor loss."""
    if df not in _checkpoints:
        shared_folder(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers: cluster settings with session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of a folder's entries that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [entry.getPath().getName() for entry in fs.globStatus(glob_path) or ()]


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, int | None]]:
    """List the name and size of each folder entry, including hidden ones. Subfolders have size ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return [
        (entry.getPath().getName(), None if entry.isDirectory() else entry.getLen())
        for entry in entries
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream a file to a new path, which may be on another file system."""
    hadoop_conf = _get_hadoop_conf(spark)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


def contains_only_table_files(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder containing only part files and table write metadata."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, table_files_glob = _get_fs_and_path(
        spark, path + "/{part-*,_SUCCESS,_temporary,.*.crc}"
    )
    return len(fs.listStatus(hadoop_path)) == len(fs.globStatus(table_files_glob) or ())


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def resolved_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, with mount points resolved, for use outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a summary or a list of names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the folder's commit marker. Call this after all other writes to the folder."""
    write_text(spark, f"{folder}/{_FINISHED}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return exists(spark, f"{folder}/{_FINISHED}")


def list_committed_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """List the numeric suffixes of committed folders named ``<prefix><number>``, in ascending order."""
    fs, marker_glob = _get_fs_and_path(spark, f"{parent}/{prefix}*/{_FINISHED}")
    folders = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    )
    return sorted(int(name.removeprefix(prefix)) for name in folders)


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next unused version folder under ``path``. Readers ignore the version until it is committed."""
    existing_versions = (
        int(name.removeprefix("version-"))
        for name in list_matching_names(spark, path, "version-" + "[0-9]" * 8)
    )
    return f"{path}/version-{max(existing_versions, default=0) + 1:08d}"


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version under ``path``."""
    if not (versions := list_committed_numbers(spark, path, "version-")):
        raise FileNotFoundError(f"nothing was completely saved under {path}")
    return f"{path}/version-{versions[-1]:08d}"
