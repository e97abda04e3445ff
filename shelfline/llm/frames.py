"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.workspace import exists, materialize, list_subfolders

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared workspace and have Spark clean up its shuffle files.

    Those files are never read again, so a pipeline only needs disk space for its largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from ``path``, or write ``compute()`` there and read it back.

    Each attempt writes to its own subdirectory, so partial output is neither read nor deleted.
    """
    for attempt_path in list_subfolders(spark, path):
        if exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
    df = compute()
    attempt_path = f"{path}/{uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(attempt_path)
    return spark.read.parquet(attempt_path)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key`` (a long) and ``sort_cols``.

    The caller must bound the group size. Unlike ``applyInArrow``, this is efficient for many small
    groups.
    """

    def apply_to_groups(batches):
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            keys = buffer[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield from func(buffer[:last_group_start])
                buffer = buffer[last_group_start:]
        if buffer is not None:
            yield from func(buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *sort_cols),
        apply_to_groups,
        schema,
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left joins."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids, returning ``text``, a 0/1 ``label`` and ``draw``.

    Rows are selected by ``draw``, a hash of the id. Labels with a null id or value are skipped, and
    texts are deduplicated per label. The sample is materialized, so the corpus is scanned once and
    never shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .distinct()
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return stored(sample.groupBy("label", "text").agg(F.min("draw").alias("draw")))
