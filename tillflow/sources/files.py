"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time, which determines its order in a file stream."""
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, milliseconds, -1)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, f"{escape_pattern(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def max_entry_number(spark: SparkSession, folder: str, suffix: str = "") -> int:
    """Return the highest numeric entry name in a folder, ignoring `suffix`, or -1 if none."""
    names = (
        path.rpartition("/")[2].removesuffix(suffix)
        for path in glob_paths(spark, folder, "*")
    )
    return max((int(name) for name in names if name.isdigit()), default=-1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file."""
    temp_path = staging_path(path)
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder and publish it atomically at `target`, which must not exist."""
    require_absent(spark, target)
    temp_path = staging_path(target)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_resolve(spark, source),
        *_resolve(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    publish(spark, temp_path, target)


def staging_path(path: str) -> str:
    """Return a unique sibling of `path` in which to stage its content."""
    return f"{path.rstrip('/')}.{uuid.uuid4().hex}.draft"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging path `draft` to `path`, failing rather than overwriting."""
    require_absent(spark, path)
    fs, hadoop_path = _resolve(spark, draft)
    if not fs.rename(hadoop_path, _resolve(spark, path)[1]):
        raise OSError(f"could not rename {draft} to {path}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


class OwnedPaths:
    """Tracks the paths that a job creates and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._claimed: set[str] = set()

    def claim(self, path: str) -> str:
        """Register and return a path that the caller will write. It must not exist yet."""
        require_absent(self._spark, path)
        self._claimed.add(path)
        return path

    def owns(self, path: str) -> bool:
        """Return whether this instance has claimed `path` or one of its ancestors."""
        parent, _, name = path.rpartition("/")
        return path in self._claimed or (
            bool(parent) and name != ".." and self.owns(parent)
        )

    def remove(self, path: str) -> None:
        """Recursively delete an owned path."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not created by this job")
        fs, hadoop_path = _resolve(self._spark, path)
        fs.delete(hadoop_path, True)
        self._claimed.discard(path)

    def remove_all(self) -> None:
        """Delete all claimed paths."""
        for path in list(self._claimed):
            self.remove(path)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
