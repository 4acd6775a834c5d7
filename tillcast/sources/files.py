"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names directly under `folder` that start with `prefix`. Empty if `folder` doesn't exist."""
    return [
        status.getPath().getName() for status in _glob_by_prefix(spark, folder, prefix)
    ]


def list_files_in_subfolders(
    spark: SparkSession, folder: str, prefix: str
) -> list[tuple[str, str]]:
    """Return (subdirectory name, full path) for each file starting with `prefix` in an immediate subdirectory."""
    file_paths = (
        status.getPath().toString()
        for status in _glob_by_prefix(spark, f"{folder}/*", prefix)
    )
    return [(file_path.rsplit("/", 2)[1], file_path) for file_path in file_paths]


def has_names(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Return whether any entry in `folder` starts with `prefix`, without fetching the names from the JVM."""
    return len(_glob_by_prefix(spark, folder, prefix)) > 0


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def move_files(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each (source, target) pair within a single file system, overwriting existing targets."""
    if not moves:
        return
    fs, _ = get_fs_and_path(spark, moves[0][0])
    uri, hadoop_conf = fs.getUri(), fs.getConf()
    if uri.getScheme() == "file":
        # Spark may use Hive's local file system, which won't overwrite, and FileContext spawns processes for each file.
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.LocalFileSystem")()
        fs.initialize(uri, hadoop_conf)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    rename_with_overwrite = None
    for source, target in moves:
        source_path = path_cls(source)
        target_path = path_cls(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            rename_with_overwrite = rename_with_overwrite or _get_overwrite_renamer(
                spark, uri, hadoop_conf
            )
            rename_with_overwrite(source_path, target_path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a completion marker."""
    fs, path = get_fs_and_path(spark, location)
    fs.create(path).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(
    spark: SparkSession, location: str, tail_bytes: int | None = None
) -> bytes:
    """Read a small file in full, or only the last `tail_bytes` bytes of a file of any size."""
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        if tail_bytes is not None:
            stream.seek(max(fs.getFileStatus(path).getLen() - tail_bytes, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def set_flag(spark: SparkSession, location: str, value: bool) -> None:
    """Write a flag file, which contains one byte when set and is empty when cleared."""
    write_bytes(spark, location, b"1" if value else b"")


def is_flag_set(spark: SparkSession, location: str) -> bool:
    """Return whether the flag file exists and is non-empty."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).getLen() > 0


def _get_overwrite_renamer(spark: SparkSession, uri, hadoop_conf):
    """Return a rename function that overwrites its target. Most file systems need FileContext's OVERWRITE option for this."""
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(uri, hadoop_conf)
    return lambda source_path, target_path: file_context.rename(
        source_path, target_path, options
    )


def _glob_by_prefix(spark: SparkSession, folder: str, prefix: str):
    fs, pattern = get_fs_and_path(spark, f"{folder}/{prefix}*")
    return fs.globStatus(pattern)


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
