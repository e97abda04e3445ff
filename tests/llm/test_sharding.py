"""Test extendible hashing against recursive bucket splitting in pure Python."""

from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def split(rows, max_bytes, prefix=""):
    """Recursively shard (doc_id, hash bits, size) rows, returning (doc_id, prefix, shard bytes)."""
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [(doc_id, prefix, total_bytes) for doc_id, _, _ in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in split(bucket, max_bytes, prefix + bit)
    ]


def test_splits_only_oversized_buckets(spark, shop_dir):
    docs = spark.read.parquet(f"{shop_dir}/documents.parquet")
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    rows = docs.select("doc_id", hash_bits, F.octet_length("text")).collect()
    result = queries.shard_assignments(spark, shop_dir, max_bytes=15_000)
    actual = result.select("doc_id", "shard_prefix", "shard_bytes").collect()
    assert normalize_rows(actual) == normalize_rows(split(rows, 15_000))
    assert len({len(row.shard_prefix) for row in actual}) > 3

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_edge_case_rows_round_trip_through_shards(session, tmp_path):
    rows = (
        [(n, generate_text(n, 30)) for n in range(40)]
        + [(77, generate_text("hot", 30))] * 25
        + make_edge_case_rows()
    )
    docs = documents(session, rows)
    shards = write_shards(docs, str(tmp_path / "shards"), max_bytes=3000).collect()
    assert sorted(row.n_docs for row in shards if row.shard_bytes > 3000) == [1, 25]

    written = session.read.parquet(str(tmp_path / "shards"))
    sizes = written.groupBy("shard_id").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))
    )
    assert dict(sizes.collect()) == {row.shard_id: row.shard_bytes for row in shards}
    expected = docs.drop("shard_id")
    assert Counter(written.select(expected.columns).collect()) == Counter(
        expected.collect()
    )


def test_splits_key_only_when_it_exceeds_max_shard_size(session):
    sources = ["hot"] * 60 + [f"site{n % 10}" for n in range(30)] + [None] * 3
    docs = documents(session, [(n, "x" * 100) for n in range(93)], sources)
    rows = assign_shards(docs, max_bytes=1000, key="source").collect()
    shard_counts = Counter(
        source for source, _ in {(row.source, row.shard_id) for row in rows}
    )
    assert shard_counts.pop("hot") >= 6 and set(shard_counts.values()) == {1}
    assert len(rows) == 93 and max(row.shard_bytes for row in rows) <= 1000


def test_empty_input_returns_no_rows(session):
    assert assign_shards(documents(session, [])).collect() == []
