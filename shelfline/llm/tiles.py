"""Partitioning of pairwise comparisons within hash buckets into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import stored


def assign_tiles(members: DataFrame, id_column: str, chunk_rows: int) -> DataFrame:
    """Replicate rows so that any two in a ``bucket`` with a different ``group`` share a tile.

    Each bucket is hash-partitioned on ``id_column`` into chunks of about ``chunk_rows`` rows, and a
    tile holds one or two chunks. Two rows in a ``tile`` should be compared if their ``side`` values
    sum to 0, which holds in exactly one tile. Single-group buckets are dropped. If a bucket's
    largest group exceeds ``chunk_rows``, its chunks are not paired with each other, so the work is
    linear in the size of that skewed group.
    """
    largest_group = F.max(F.struct("count", "group"))
    is_large = largest_group["count"] > chunk_rows
    large_group_size = F.when(is_large, largest_group["count"]).otherwise(0)
    bucket_stats = stored(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.when(is_large, largest_group["group"]).alias("large_group"),
            F.ceil(large_group_size / chunk_rows).alias("large_chunks"),
            F.ceil((F.sum("count") - large_group_size) / chunk_rows).alias(
                "other_chunks"
            ),
        )
        .filter("groups > 1")
    )
    in_large = F.col("group") == F.col("large_group")
    id_hash = F.xxhash64("bucket", id_column)
    n_large = F.col("large_chunks")
    n_other = F.col("other_chunks")
    chunk = F.when(in_large, n_other + F.pmod(id_hash, n_large)).otherwise(
        F.pmod(id_hash, n_other)
    )
    n_partners = F.when(in_large, n_other).otherwise(n_other + n_large)
    chunk_pair = F.least("chunk", "partner"), F.greatest("chunk", "partner")
    # Force a sort-merge join: both sides grow with the input and compress so well that Spark's
    # size estimates could trigger an unsafe broadcast.
    return (
        members.join(bucket_stats.hint("merge"), "bucket")
        .withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            *members.columns,
            F.xxhash64("bucket", *chunk_pair).alias("tile"),
            F.signum(F.col("chunk") - F.col("partner")).cast("int").alias("side"),
        )
    )
