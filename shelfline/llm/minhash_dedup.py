"""Near-duplicate detection by MinHash LSH with tensored banding, verified on full shingle sets.

Each document gets ``m`` *half keys* of a few minhashes each, and every pair of half keys is the key
of one hash table. So ``m * (m - 1) / 2`` tables need only ``m`` half keys, about the square root of
the cost of independent bands (Andoni and Indyk, "Efficient algorithms for substring near neighbor
problem", SODA 2006).

Buckets are never expanded into all pairs. Each member is first compared with its bucket's leader
(the smallest id), which connects most duplicate clusters in linear time. Members still in different
components are then compared in tiles, where a bitmap filter with no false negatives prunes most
pairs. Text is joined only to the remaining candidates, and each tile emits only the edges that
merge two components.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache, partial
from itertools import combinations, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    mix_hashes,
    window_hashes,
)
from shelfline.llm.components import connected_components, with_components
from shelfline.llm.frames import map_batches, map_groups, stored
from shelfline.llm.texts import WordBatch, to_list_array, map_texts
from shelfline.llm.tiles import assign_tiles

_KEYS_PER_TASK = 1_000_000
_PAIR_SCHEMA = "doc_id long, other_id long"
_TILE_COLUMNS = (
    "tile",
    "side",
    "second_half",
    "doc_id",
    "group",
    "n_shingles",
    "halves",
    "bitmap",
)


def half_keys_needed(threshold: float, hashes_per_half: int, miss_rate: float) -> int:
    """Return the number of half keys needed for a false negative rate of at most ``miss_rate``.

    The rate is the probability that two sets with similarity ``threshold`` share fewer than two.
    """
    p_match, count = threshold**hashes_per_half, 2
    while (1 - p_match) ** count + count * p_match * (1 - p_match) ** (
        count - 1
    ) > miss_rate:
        count += 1
    return count


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    words = WordBatch(pc.ascii_lower(texts))
    word_hashes, shingle_sets = words.hashes(), []
    shingles = window_hashes(word_hashes, shingle_words)
    for start, length in zip(words.bounds.tolist(), np.diff(words.bounds).tolist()):
        if length >= shingle_words:
            doc_shingles = np.sort(shingles[start : start + length - shingle_words + 1])
            shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
        else:
            shingle_sets.append(
                window_hashes(word_hashes[start : start + length], max(length, 1))
            )
    return shingle_sets


def _build_bitmap(hashes: np.ndarray) -> bytes:
    """Build an XOR bitmap with two to four bits per shingle, where each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    n_bits = max(256, 2 << len(hashes).bit_length())
    flip_counts = np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits((flip_counts & 1).astype(bool)).tobytes()


def _sketch(texts: pa.Array, shingle_words: int, multipliers: np.ndarray):
    """Return each text's shingle count, half keys (one per row of ``multipliers``) and bitmap."""
    shingle_sets = _hash_shingles(texts, shingle_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | 1
    starts = lengths_to_bounds(sizes)[:-1][sizes > 0]
    halves = np.zeros((len(multipliers), len(starts)), np.uint64)
    for i, row in enumerate(multipliers):
        for multiplier in row:
            minhashes = np.minimum.reduceat(shingles * multiplier, starts)
            halves[i] = mix_hashes(halves[i] ^ minhashes)
    half_keys = to_list_array(
        halves.T.ravel().view(np.int64), lengths_to_bounds(sizes > 0) * len(halves)
    )
    return sizes, half_keys, [_build_bitmap(hashes) for hashes in shingle_sets]


def _assign_lsh_buckets(sketches: DataFrame, n_half_keys: int) -> DataFrame:
    """Assign each document to one ``bucket`` per pair of half keys."""
    pairs = [f"struct({a}, {b})" for a, b in combinations(range(n_half_keys), 2)]
    # Spark sizes partitions by input bytes, which does not account for the exploded keys.
    n_partitions = sketches.count() * len(pairs) // _KEYS_PER_TASK + 1
    repartitioned = sketches.select("doc_id", "halves").repartition(n_partitions)
    exploded = repartitioned.selectExpr(
        "*", f"inline(array({', '.join(pairs)})) AS (a, b)"
    )
    bucket_expr = "xxhash64(a, b, halves[a], halves[b]) AS bucket"
    return exploded.selectExpr("doc_id", bucket_expr, "b AS second_half")


def _fold_bitmap(bitmap: bytes, n_bytes: int) -> int:
    """XOR-fold a bitmap into an integer equal to the same set's bitmap of size ``n_bytes``."""
    bits = 0
    for start in range(0, len(bitmap), n_bytes):
        bits ^= int.from_bytes(bitmap[start : start + n_bytes])
    return bits


def _find_candidate_pairs(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple]:
    """Yield the pairs of rows in each tile that pass the size and bitmap filters.

    To avoid duplicates, a pair is only emitted for the table of its first two shared half keys.
    """
    numer, denom = threshold.as_integer_ratio()
    for _, tile in groupby(batch.to_pandas().itertuples(), attrgetter("tile")):
        smaller_rows = []
        for large in tile:
            n_bytes = len(large.bitmap)
            unfolded_bits = large_bits = int.from_bytes(large.bitmap)
            for small, small_bits in reversed(smaller_rows):
                if small.n_shingles * denom < large.n_shingles * numer:
                    break
                if small.group == large.group or small.side + large.side:
                    continue
                if len(small.bitmap) < n_bytes:
                    n_bytes = len(small.bitmap)
                    large_bits = _fold_bitmap(large.bitmap, n_bytes)
                max_distance = (
                    (small.n_shingles + large.n_shingles)
                    * (denom - numer)
                    // (denom + numer)
                )
                if (small_bits ^ large_bits).bit_count() > max_distance:
                    continue
                if (
                    np.count_nonzero(
                        (small.halves == large.halves)[: large.second_half]
                    )
                    == 1
                ):
                    yield small, large
            smaller_rows.append((large, unfolded_bits))


def _make_similarity_check(
    shingle_words: int, threshold: Fraction
) -> Callable[[str, str], bool]:
    """Return a predicate for whether two texts' exact Jaccard similarity meets ``threshold``."""

    @lru_cache(maxsize=4)
    def get_shingles(text: str) -> set:
        words = text.encode().lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
        )

    def is_similar(text: str, other_text: str) -> bool:
        first = get_shingles(text)
        second = get_shingles(other_text)
        overlap = len(first & second)
        return overlap > 0 and overlap >= threshold * (
            len(first) + len(second) - overlap
        )

    return is_similar


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return an edge for each bucket member that is similar to its leader (the smallest id)."""

    def verify_pairs(batches):
        is_similar = _make_similarity_check(shingle_words, threshold)
        for batch in batches:
            mask = list(
                map(
                    is_similar,
                    batch["text"].to_pylist(),
                    batch["other_text"].to_pylist(),
                )
            )
            yield batch.select(["doc_id", "other_id"]).filter(
                pa.array(mask, pa.bool_())
            ).columns

    pairs = stored(
        members.select("doc_id", "other_id").where("doc_id != other_id").distinct()
    )
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return map_batches(text_pairs, verify_pairs, _PAIR_SCHEMA)


def _links_between_groups(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return enough edges between groups to connect all groups that have similar members."""

    def prefilter(batch):
        indices = {
            row.Index
            for pair in _find_candidate_pairs(batch, threshold)
            for row in pair
        }
        yield batch.take(pa.array(sorted(indices), pa.int64())).columns

    def verify_pairs(batch):
        is_similar = _make_similarity_check(shingle_words, threshold)
        parents = {}

        def find_root(group: int) -> int:
            while group in parents:
                group = parents[group]
            return group

        for small, large in _find_candidate_pairs(batch, threshold):
            low, high = sorted((find_root(small.group), find_root(large.group)))
            if low != high and is_similar(small.text, large.text):
                parents[high] = low
        yield list(parents), list(parents.values())

    tiles = tiles.select(*_TILE_COLUMNS)
    candidates = map_groups(
        tiles, "tile", ["n_shingles"], prefilter, tiles.schema
    ).join(texts, "doc_id")
    return map_groups(candidates, "tile", ["n_shingles"], verify_pairs, _PAIR_SCHEMA)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    hashes_per_half: int = 3,
    chunk_rows: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Cluster documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` for each input row. ASCII letters are lowercased first. Pairs below the
    threshold never match. A pair exactly at the threshold is missed with probability ``miss_rate``,
    and more similar pairs far less often.

    A text shorter than ``shingle_words`` is a single shingle. Rows with a null id, null text or no
    words match nothing. Long texts are not truncated. Rows with the same id, such as duplicate
    rows, share a component. Empty input returns no rows. Other columns are ignored, regardless of
    their names.

    Texts with similarity ``s`` share a given bucket with probability
    ``s ** (2 * hashes_per_half)``. Increase ``hashes_per_half`` if many texts are moderately
    similar: this needs more tables for the same ``miss_rate``, but produces far fewer false
    positive candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    shape = half_keys_needed(threshold, hashes_per_half, miss_rate), hashes_per_half
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=shape, dtype=np.uint32) | 1
    )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        map_texts(
            docs.withColumn("digest", F.unhex(F.sha2("text", 256))),
            partial(_sketch, shingle_words=shingle_words, multipliers=multipliers),
            "n_shingles long, halves array<long>, bitmap binary",
            keep=("doc_id", "digest"),
        )
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "halves", "bitmap")
    ]
    deduped = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    deduped = stored(deduped)
    exact_matches = eligible.join(
        deduped.selectExpr("digest", "doc_id AS other_id"), "digest"
    )

    keys = _assign_lsh_buckets(deduped, len(multipliers))
    leaders = keys.groupBy("bucket").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    # Force sort-merge joins. Spark estimates keys and texts from their file size, which is far
    # below their size in memory, and would otherwise collect them on the driver for a broadcast.
    members = stored(
        keys.hint("merge").join(stored(leaders.where("n > 1").drop("n")), "bucket")
    )
    candidates = stored(members.select("doc_id").distinct())
    texts = stored(docs.where("text IS NOT NULL").join(candidates, "doc_id").distinct())
    texts = texts.hint("merge")

    edges = _links_to_leaders(members, texts, shingle_words, exact_threshold)
    groups = connected_components(
        edges.union(exact_matches.select("doc_id", "other_id"))
    )

    def with_group(df: DataFrame) -> DataFrame:
        return with_components(df, "doc_id", groups).withColumnRenamed(
            "component_id", "group"
        )

    tiles = assign_tiles(with_group(members), "doc_id", chunk_rows).join(
        deduped, "doc_id"
    )
    merged = connected_components(
        _links_between_groups(tiles, texts, shingle_words, exact_threshold)
    )
    return with_components(with_group(sketches), "group", merged).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    ``kwargs`` are passed to ``near_duplicates``. Rows with the same id are deduplicated using the
    text hash as a tiebreaker. All rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicates(docs, **kwargs).where("NOT kept").select("doc_id").distinct()
    )
    nested = docs.select("doc_id", F.struct("*").alias("doc"))
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64("doc.text"))
    deduped = (
        nested.where("doc_id IS NOT NULL")
        .withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .join(stored(duplicate_ids), "doc_id", "left_anti")
    )
    return deduped.select("doc.*").union(docs.where("doc_id IS NULL"))
