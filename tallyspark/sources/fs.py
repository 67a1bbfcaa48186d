"""File-system checks through Hadoop's API, so they work the same on local
disk and on cluster storage (HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def names(spark: SparkSession, path: str) -> list[str]:
    """Entry names directly under a folder; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def modified(spark: SparkSession, path: str) -> int:
    """Modification time in milliseconds; 0 when the path does not exist."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime()) if fs.exists(hpath) else 0


def publish_files(spark: SparkSession, staging: str, target: str, prefix: str) -> None:
    """Move the Parquet files a finished write left in ``staging`` into
    ``target`` under new names, so a file-stream source sees them appear
    whole."""
    fs, _ = _fs_path(spark, staging)
    jvm = spark.sparkContext._jvm
    for name in names(spark, staging):
        if name.endswith(".parquet"):
            fs.rename(jvm.org.apache.hadoop.fs.Path(staging, name), jvm.org.apache.hadoop.fs.Path(target, prefix + name))
