"""Shared workspace for intermediate tables and default outputs, plus file system helpers.

Paths go through the Hadoop FileSystem API, so anything Spark can read works: HDFS, S3, GCS or a
shared mount.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SPARK_FILE_PREFIXES = ("part-", ".part-", "_temporary", ".spark-staging")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a local or mounted location, or ``None`` for other file systems."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted immediate subdirectories of ``path``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is absent, empty or a previous Spark output."""
    if not exists(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if not name.startswith(_SPARK_FILE_PREFIXES) and "=" not in name:
            raise FileExistsError(
                f"Not overwriting {path}: it holds {name}, which no job wrote"
            )


@contextmanager
def folder_kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory path under ``parent``, deleting it only if the block succeeds."""
    path = f"{parent}/{uuid4().hex}"
    yield path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def generate_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path in the shared workspace."""
    return f"{get_workspace_root(spark)}/shelfline/{prefix}-{uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, output_path: str | None, prefix: str
) -> str:
    """Return ``output_path`` if set, otherwise a unique path in the shared workspace."""
    return output_path or generate_workspace_path(spark, prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a shared Parquet table that survives executor loss.

    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = generate_workspace_path(spark, "intermediate")
    rows.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
