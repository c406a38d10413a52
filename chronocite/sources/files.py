"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def commit_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def claim_folder(spark: SparkSession, folder: str, job: str) -> None:
    """Reserve a new directory for a restartable ``job``, or verify that the job already owns it."""
    marker_path = f"{folder}/job.txt"
    if exists(spark, marker_path):
        if (owner := read_marker(spark, marker_path)) != job:
            raise FileExistsError(f"{folder} holds the work of another job: {owner}")
    elif any(not name.endswith(".draft") for name in children(spark, folder)):
        raise FileExistsError(
            f"{folder} exists already and is not the output of this job"
        )
    else:
        write_marker(spark, marker_path, job)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a file created by :func:`write_marker`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ScratchDirectory:
    """A per-run temporary directory, created under ``parent`` and deleted on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.root = f"{parent}/chronocite-{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(spark, self.root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def release(self, spark: SparkSession, folder: str) -> None:
        """Delete a scratch subdirectory early. Raises ``ValueError`` for any other path."""
        if not folder.startswith(f"{self.root}/"):
            raise ValueError(f"{folder} is not a scratch table of this run")
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
