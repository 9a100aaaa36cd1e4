"""File and directory utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spreadwatch.session import unless_set

# Row groups of this size keep files splittable across tasks and let time filters skip data.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 131_072,
    "parquet.block.size": 32 << 20,
}


def in_even_files(rows: DataFrame, *folder_columns: str) -> DataFrame:
    """Rebalance before a write, so large partitions span tasks and small ones yield one file.

    Requires adaptive query execution, which Spark disables in stateful streaming micro-batches.
    """
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance", *folder_columns) if aqe_enabled else rows


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _hadoop_path_class(spark: SparkSession) -> JavaClass:
    return _java_class(spark, "org.apache.hadoop.fs.Path")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_path_class(spark)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str, pattern: str = ".*") -> list[str]:
    """Return the sorted entry names that match a regex, or an empty list if ``path`` is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if re.fullmatch(pattern, name))


def walk(spark: SparkSession, path: str, skipped: str) -> Iterator[str]:
    """Recursively yield relative file paths, excluding subdirectories prefixed with ``skipped``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    pending_dirs = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    to_paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths
    batch_get = _make_batch_getter(spark)
    while pending_dirs:
        prefix, directory = pending_dirs.pop()
        statuses = fs.listStatus(directory)
        names = batch_get(to_paths(statuses), "getName")
        dir_flags = batch_get(statuses, "isDirectory")
        for index, (name, dir_flag) in enumerate(zip(names, dir_flags)):
            if dir_flag == "false":
                yield prefix + name
            elif dir_flag == "true" and not name.startswith(skipped):
                pending_dirs.append((f"{prefix}{name}/", statuses[index].getPath()))


def _make_batch_getter(spark: SparkSession) -> Callable[[JavaObject, str], list[str]]:
    """Build a function that maps a getter over a Java array. Results must not contain a slash.

    A Py4J round trip costs more than listing a file, so results are fetched as one joined string.
    """
    package = "org.apache.commons.collections4"
    array_iterator = _java_class(spark, f"{package}.IteratorUtils").arrayIterator
    invoker = _java_class(spark, f"{package}.TransformerUtils").invokerTransformer
    collect = _java_class(spark, f"{package}.CollectionUtils").collect
    join = _java_class(spark, "org.apache.hadoop.util.StringUtils").join
    return lambda array, name: join(
        "/", collect(array_iterator(array), invoker(name))
    ).split("/")


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read exactly these files with Spark's text source, sending all paths in one Py4J call."""
    split = _java_class(spark, "org.apache.hadoop.util.StringUtils").getStringCollection
    with per_core_file_listing(spark):
        return spark.read.text(split("\0".join(map(escaped, paths)), "\0"))


def replace_suffixes(
    spark: SparkSession, path: str, pattern: str, ending: str
) -> dict[str, int]:
    """Change the extension of files matching a glob and return their sizes by new relative path."""
    fs, glob_path = get_fs_and_path(spark, f"{escaped(path)}/{pattern}")
    path_class = _hadoop_path_class(spark)
    depth = pattern.count("/") + 1
    sizes = {}
    for status in fs.globStatus(glob_path) or ():
        new_path = (old_path := status.getPath()).toString().rpartition(".")[0] + ending
        if not fs.rename(old_path, path_class(new_path)):
            raise OSError(f"could not name a file {new_path}")
        sizes["/".join(new_path.split("/")[-depth:])] = status.getLen()
    return sizes


def escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob to a regular expression, using the same Hadoop rules as Spark."""
    return spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()


def per_core_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of one per file."""
    num_tasks = spark.sparkContext.defaultParallelism
    return unless_set(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost from its 4 MB default, so scans pack more small files per task."""
    return unless_set(spark, {"spark.sql.files.openCostInBytes": "32k"})


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a directory, which must not already exist, and delete it on exit."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def remove_owned_folder(spark: SparkSession, made_here: str) -> None:
    """Recursively delete a directory. The caller must have created it during this run."""
    fs, hadoop_path = get_fs_and_path(spark, made_here)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, creating parents as needed. ``new_path`` must not exist."""
    fs, target = get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(get_fs_and_path(spark, path)[1], target):
        raise OSError(f"could not move {path} to {new_path}")


def move_contents(spark: SparkSession, path: str, new_path: str, depth: int) -> None:
    """Merge non-hidden entries into ``new_path`` down to ``depth``. New directories move whole."""
    for name in list_dir(spark, path, "[^._].*"):
        if depth and exists(spark, f"{new_path}/{name}"):
            move_contents(spark, f"{path}/{name}", f"{new_path}/{name}", depth - 1)
        else:
            move(spark, f"{path}/{name}", f"{new_path}/{name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file, returning an empty string if it is missing or fails its checksum."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return stream.readAllBytes().decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
    return ""


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that Arrow file systems accept."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to a new directory finished, based on its success marker."""
    return exists(spark, f"{path}/_SUCCESS")
