"""Hadoop FileSystem helpers for small files, directory listings and the shared scratch directory."""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from epitherm.errors import JobError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_SUCCESS"
CLAIM_MARKER = "_CLAIMED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, using the cluster's default file system if it has no scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory, in milliseconds since the epoch."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def try_claim_folder(spark: SparkSession, folder: str) -> bool:
    """Claim a directory for this writer with a marker file; return False if it is already claimed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{CLAIM_MARKER}")
    return file_system.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes for intermediate data.

    It is configured through ``spark.checkpoint.dir``. Only a local-mode session without a
    checkpoint directory falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise JobError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epitherm-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return the current Spark application's subdirectory of the shared directory."""
    return f"{get_shared_folder(spark)}/epitherm/{spark.sparkContext.applicationId}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


class StagingFolder:
    """A new, uniquely named directory under ``parent``; the only kind that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def publish(self, target: str) -> bool:
        """Rename the staging directory to ``target``; if that exists, discard the staged data and return False.

        On file systems with atomic rename, such as HDFS, exactly one concurrent writer succeeds.
        """
        file_system, source = _resolve_hadoop_path(self._spark, self.path)
        destination = _resolve_hadoop_path(self._spark, target)[1]
        file_system.mkdirs(destination.getParent())
        renamed = file_system.rename(source, destination)
        # If the target already exists, Hadoop moves the source directory inside it.
        if exists(self._spark, nested_path := f"{target}/{source.getName()}"):
            self.path, renamed = nested_path, False
        if not renamed:
            self.discard()
        return renamed

    def discard(self) -> None:
        """Delete the directory, success marker first, so that a partially deleted one never looks complete."""
        for path in (f"{self.path}/{COMPLETE_MARKER}", self.path):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
