"""File system utilities and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.errors import ConfigurationError

# Paths this process has allocated for intermediate results.
_intermediate_paths: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerdock-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/ledgerdock/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path, registered for cleanup by `discard_intermediates`."""
    path = new_scratch_path(spark, prefix)
    _intermediate_paths.append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory and read it back.

    The result has no lineage, survives executor loss, and has a known size.
    """
    path = new_intermediate_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard_intermediates(spark: SparkSession) -> None:
    """Delete this process's intermediate files. Call only after all results have been consumed.

    DataFrames that depend on them cannot be read afterwards. Persisted tables are not affected.
    """
    while _intermediate_paths:
        file_system, hadoop_path = _get_filesystem_and_path(
            spark, _intermediate_paths.pop()
        )
        file_system.delete(hadoop_path, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names; empty for a missing path, or a file's own name."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_partition_dir_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the directory name Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(
        column, None if value is None else str(value)
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
