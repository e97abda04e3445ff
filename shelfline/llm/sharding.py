"""Size-bounded document sharding using extendible hashing in plain Spark SQL.

Every row has a hash *address*, and a bucket holds the rows whose address starts with its prefix.
A bucket is split on the next bit only if it exceeds the byte limit, so shards that still fit keep
their id and rows as the corpus grows. A bucket's id is a leading 1 bit followed by its prefix: the
whole corpus is bucket 1, and the children of bucket ``n`` are ``2n`` and ``2n + 1``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import stored

_KEY_BITS, _ROW_BITS = 32, 30
_ADDRESS_BITS = _KEY_BITS + _ROW_BITS
# Extra bits examined per pass beyond what a uniform split needs, and the maximum bits per pass.
_SPARE_BITS, _MAX_STRIDE = 6, 16
_SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")
_SHARD_TYPE = "struct<shard_id: long, shard_depth: int, shard_bytes: long>"


class _DirectoryPage(NamedTuple):
    """A page of the hash directory, where ``slots`` maps ``depth``-bit prefixes to shards."""

    depth: int
    slots: DataFrame


def _hash_address(key: str) -> Column:
    """Concatenate the key hash and row hash, so that only keys too large for a shard are split."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _KEY_BITS)
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), "doc_id", "text"), 64 - _ROW_BITS
    )
    return (
        F.lit(1 << _ADDRESS_BITS) + F.shiftleft(key_hash, _ROW_BITS) + row_hash
    ).alias("address")


def _bucket_at(depth: int) -> Column:
    return F.shiftright("address", _ADDRESS_BITS - depth)


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, which is the row's contribution to shard size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _compute_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate the buckets in a depth range, keeping the root and children of split buckets."""
    aggs = {"n_bytes": F.sum("n_bytes"), "low": F.min("low"), "high": F.max("high")}
    agg_columns = [agg.alias(name) for name, agg in aggs.items()]
    siblings = Window.partitionBy(F.shiftright("bucket", 1))

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    return (
        sizes.withColumns({"low": F.col("address"), "high": F.col("address")})
        .groupBy(_bucket_at(max_depth).alias("slot"))
        .agg(*agg_columns)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(
            "depth", F.expr(f"shiftright(slot, {max_depth} - depth)").alias("bucket")
        )
        .agg(*agg_columns)
        .withColumn(
            "parent_splits",
            should_split(*(agg.over(siblings) for agg in aggs.values())),
        )
        .filter("parent_splits OR depth = 0")
        .withColumn("splits", should_split(*map(F.col, aggs)))
    )


def _build_page(shards: DataFrame, depth: int) -> _DirectoryPage:
    """Build a directory page by expanding each shard to all ``depth``-bit prefixes it covers."""
    shift = f"({depth} - depth)"
    slots = F.expr(
        f"sequence(bucket << {shift}, (bucket << {shift}) | ((1L << {shift}) - 1))"
    )
    shard = F.struct("bucket", "depth", "n_bytes").cast(_SHARD_TYPE)
    entries = shards.select(F.explode(slots).alias("slot"), shard.alias("listed"))
    return _DirectoryPage(depth, stored(entries))


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    """Split buckets until all fit. Each pass aggregates only the rows of oversized buckets."""
    pages, depth = [], -1
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0]
    while largest_bytes is not None:
        stride = min(
            (largest_bytes // max_bytes).bit_length() + _SPARE_BITS, _MAX_STRIDE
        )
        min_depth = depth + 1
        depth = min(depth + stride, _ADDRESS_BITS)
        buckets = stored(_compute_buckets(sizes, min_depth, depth, max_bytes))
        is_pending = F.col("splits") & (F.col("depth") == depth)
        max_leaf_depth, largest_bytes = buckets.agg(
            F.max(F.when(~F.col("splits"), F.col("depth"))),
            F.max(F.when(is_pending, F.col("n_bytes"))),
        ).first()
        if max_leaf_depth is not None:
            pages.append(_build_page(buckets.filter("NOT splits"), max_leaf_depth))
        if largest_bytes is not None:
            pending = buckets.filter(is_pending).select("bucket")
            sizes = stored(
                sizes.join(pending, _bucket_at(depth) == F.col("bucket"), "left_semi")
            )
    return pages


def assign_shards(
    docs: DataFrame, max_bytes: int = 64 << 20, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` (prefix bits) and ``shard_bytes`` (total text size).

    Rows with the same ``key`` share a shard unless their combined size exceeds the limit. A shard
    exceeds ``max_bytes`` only if it consists of a single oversized text or duplicates of one row,
    which hashing cannot separate. Null texts count as zero bytes, and null is a valid key. Existing
    columns with these three names are replaced. Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    sizes = stored(docs.select(_hash_address(key), text_bytes().alias("n_bytes")))
    doc = F.struct("*").dropFields(*_SHARD_COLUMNS).alias("doc")
    sharded = docs.select(
        doc, _hash_address(key), F.lit(None).cast(_SHARD_TYPE).alias("shard")
    )
    for page in _build_directory(sizes, max_bytes):
        sharded = sharded.join(
            page.slots, _bucket_at(page.depth) == F.col("slot"), "left"
        )
        sharded = sharded.select(
            "doc", "address", F.coalesce("shard", "listed").alias("shard")
        )
    return sharded.select("doc.*", "shard.*")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = 64 << 20, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and return a shard summary."""
    sharded = assign_shards(docs, max_bytes, key)
    # Duplicate rows can exceed any limit, so salt oversized shards by partition id to avoid skew.
    salt = F.when(F.col("shard_bytes") > max_bytes, F.spark_partition_id())
    partitioned = sharded.select(F.struct("*").alias("row"), salt.alias("spread"))
    partitioned = partitioned.repartition("row.shard_id", "spread").select("row.*")
    partitioned.write.partitionBy("shard_id").parquet(path)
    written = docs.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy(*_SHARD_COLUMNS).agg(F.count("*").alias("n_docs"))
