"""Report queries that run each corpus operator on the full tables in a data directory."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.abuse_lexicon import Lexicon, learn_lexicon
from shelfline.llm.embedding_dedup import find_embedding_duplicates
from shelfline.llm.minhash_dedup import near_duplicates
from shelfline.llm.mixing import mix_counts, rotating_weights
from shelfline.llm.packing import tokenize_and_split, pack_pieces
from shelfline.llm.quality import score_quality, train_quality_model
from shelfline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from shelfline.llm.sharding import assign_shards, text_bytes
from shelfline.llm.substring_dedup import remove_repeated_words
from shelfline.llm.suffix_dedup import remove_repeated_bytes
from shelfline.llm.toxicity import score_toxicity
from shelfline.sources.tables import read_table


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate toxicity accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def lexicon_from_labels(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn an abuse lexicon from ``docs`` and the ``data_dir`` labels, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~is_held_out()))


def pack_with_checksums(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path or default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95 and keep the first of each group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the repetition heuristics and a classifier trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those whose labels were held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, lexicon_from_labels(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, max_bytes: int = 64 << 20
) -> DataFrame:
    """Assign each document to a shard and report the shard's hash prefix and size."""
    return assign_shards(read_table(spark, data_dir, "documents"), max_bytes).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        "shard_id",
        "shard_depth",
        F.substr(F.bin("shard_id"), F.lit(2)).alias("shard_prefix"),
        "shard_bytes",
        (F.col("shard_bytes") > max_bytes).alias("oversized"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate substrings of at least 200 bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base rule matches.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, with_context=True) for rule in BASE_RULES), *FORMAT_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 2,048 tokens."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"), tokenizer_path)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate passages of at least 35 words."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams and keep the first of each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a full-size mix with source weights 1, 2, 3."""
    return mix_counts(read_table(spark, data_dir, "documents"), rotating_weights)
