"""File operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM: fetching them individually costs three Py4J calls each.
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder without overwriting. The target's parent folder must exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Never overwrites an existing file."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


class OwnedPaths:
    """Tracks the paths an object created in this process and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, *paths: str) -> None:
        self._paths.update(paths)

    def remove(self, path: str) -> None:
        """Recursively delete a tracked path. Untracked paths are ignored."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
