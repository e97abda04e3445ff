"""Near-duplicate embedding detection using LSH on binary codes and exact cosine verification.

1. Identical vectors are deduplicated, then given codes and correction factors (``binary_codes``).
2. Subsets of the code bits form the LSH keys. Only codes, not vectors, are shuffled to buckets.
3. Within a bucket, a pair is a *candidate* if the upper confidence bound of its cosine similarity
   meets the threshold. Each pair is counted once, in the first table where it collides.
4. Only rows in a candidate pair are joined back to their vectors. Tasks verify those pairs exactly
   and return a link count and a spanning edge per row instead of the pairs.

A dense cluster that would skew its buckets gets a *core*: the vectors within half the threshold
angle of its centre. These all link to each other, so they are counted without pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.arrays import run_start_mask, slice_by_size, mix_hashes
from shelfline.llm.binary_codes import Codebook, extract_key_bits, table_masks
from shelfline.llm.components import connected_components, with_components
from shelfline.llm.frames import map_batches, map_groups, stored
from shelfline.llm.texts import ByteBatch, to_binary_array, to_list_array
from shelfline.llm.tiles import assign_tiles

_CODE_SCHEMA = (
    "dimension int, code binary, factors array<float>, buckets array<long>, core long"
)
_TILE_ASSIGNMENT_SCHEMA = "row long, tile long, table int, side int"
_LINK_SCHEMA = "row long, vec_id long, root long, n_links long"
_ROUNDING_MARGIN = 1e-4
_MAX_BATCH_ELEMENTS = 1 << 20
# Sample size for dense cluster detection, and the minimum number of sampled rows per cluster.
_SAMPLE_ROWS, _MIN_CLOUD_SAMPLE = 2048, 4


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two so that squaring cannot overflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalize_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (rows, unit vectors) for each dimension, skipping zero and non-finite vectors."""
    dimensions = pc.list_value_length(rows["embedding"]).to_numpy()
    for dimension in np.unique(dimensions):
        batch = rows.filter(dimensions == dimension)
        vectors = _to_matrix(batch["embedding"])
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if is_valid.any():
            vectors = _rescale_vectors(vectors[is_valid])
            yield batch.filter(is_valid), vectors / np.linalg.norm(
                vectors, axis=1, keepdims=True
            )


def _find_dense_cluster_centres(
    rows: DataFrame, threshold: float, min_fraction: float
) -> list[np.ndarray]:
    """Return the centres of dense clusters that contain at least ``min_fraction`` of a sample.

    This is only an optimization: the resulting links are the same for any centres, or none.
    """
    sample = (
        rows.orderBy(F.xxhash64("vec_id", "embedding")).limit(_SAMPLE_ROWS).toArrow()
    )
    centres = []
    min_cluster_size = max(_MIN_CLOUD_SAMPLE, min_fraction * len(sample))
    for _, unit_vectors in chain.from_iterable(
        map(_normalize_by_dimension, sample.combine_chunks().to_batches())
    ):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (degrees := adjacency.sum(axis=1)).max() >= min_cluster_size:
            cluster_indices = np.flatnonzero(adjacency[degrees.argmax()])
            vector_sum = unit_vectors[cluster_indices].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[:, cluster_indices] = False
    return centres


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()
    return (batch[start:stop] for start, stop in pairwise([*tile_starts, len(batch)]))


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each row's connected component, given (left, right) edges."""
    roots = np.arange(n_rows)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


@dataclass
class _SimilaritySearch:
    """Executor-side similarity search steps and their shared configuration."""

    threshold: float
    confidence: float
    masks: np.ndarray
    centres: list[np.ndarray]
    seed: int
    codebooks: dict[int, Codebook] = field(default_factory=dict)

    def codebook(self, dimension: int) -> Codebook:
        if dimension not in self.codebooks:
            self.codebooks[dimension] = Codebook(dimension, self.seed)
        return self.codebooks[dimension]

    def buckets(self, codes: np.ndarray, dimension: int) -> np.ndarray:
        """Return each code's bucket per table. No bucket is shared across tables or dimensions."""
        keys = mix_hashes(
            np.arange(len(self.masks), dtype=np.uint64) + np.uint64(dimension << 32)
        )
        for key_bits, masks in zip(extract_key_bits(codes).T, self.masks.T):
            keys = mix_hashes(mix_hashes(keys ^ (key_bits[:, None] & masks)))
        return keys.view(np.int64)

    def cores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based id of the first core containing each vector, or 0 if there is none."""
        core_ids = np.zeros(len(unit_vectors), np.int64)
        min_cosine = np.sqrt((1 + self.threshold) / 2) + 1e-9
        for core_id, centre in enumerate(self.centres, 1):
            if len(centre) == unit_vectors.shape[1]:
                core_ids[(core_ids == 0) & (unit_vectors @ centre >= min_cosine)] = (
                    core_id
                )
        return core_ids

    def encode(self, batches):
        """Add the code columns, dropping zero and non-finite vectors."""
        for rows, unit_vectors in chain.from_iterable(
            map(_normalize_by_dimension, batches)
        ):
            dimension = unit_vectors.shape[1]
            offsets = np.arange(len(unit_vectors) + 1)
            codes, factors = self.codebook(dimension).encode(unit_vectors)
            yield (
                *rows.columns,
                np.full(len(codes), dimension, np.int32),
                to_binary_array(codes.ravel(), offsets * codes.shape[1]),
                to_list_array(factors.ravel().astype(np.float32), offsets * 2),
                to_list_array(
                    self.buckets(codes, dimension).ravel(), offsets * len(self.masks)
                ),
                self.cores(unit_vectors),
            )

    def open_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs assigned to this tile, using only the binary codes."""
        codebook = self.codebook(tile["dimension"][0].as_py())
        codes = ByteBatch(tile["code"]).codes.reshape(len(tile), -1)
        factors = _to_matrix(tile["factors"])
        margins = (
            self.confidence * codebook.deviations(factors, self.threshold)
            + _ROUNDING_MARGIN
        )
        left, right = np.nonzero(
            codebook.estimates(codes, factors) + margins >= self.threshold
        )
        sides = tile["side"].to_numpy()
        groups = tile["group"].to_numpy()
        key_bits = extract_key_bits(codes)
        is_assigned = (
            (left < right)
            & (sides[left] + sides[right] == 0)
            & (groups[left] != groups[right])
        )
        left = left[is_assigned]
        right = right[is_assigned]
        for earlier_mask in self.masks[: tile["table"][0].as_py()]:
            keys_differ = ((key_bits[left] ^ key_bits[right]) & earlier_mask).any(
                axis=1
            )
            left = left[keys_differ]
            right = right[keys_differ]
        return left, right

    def screen(self, batch):
        """Yield the tile assignments of rows that have a candidate pair in that tile."""
        is_candidate = [
            np.isin(range(len(tile)), self.open_pairs(tile))
            for tile in _iter_tiles(batch)
        ]
        yield batch.filter(np.concatenate(is_candidate)).select(
            ["row", "tile", "table", "side"]
        ).columns

    def confirm(self, batch):
        """Verify candidates exactly; yield each row's link count and component root in its tile."""
        link_counts, roots = [], []
        for tile in _iter_tiles(batch):
            left, right = self.open_pairs(tile)
            vectors = _rescale_vectors(_to_matrix(tile["embedding"]))
            dot_products = np.empty(len(left))
            for chunk in slice_by_size(
                np.full(len(left), vectors.shape[1]), _MAX_BATCH_ELEMENTS
            ):
                dot_products[chunk] = np.einsum(
                    "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
                )
            sq_norms = np.einsum("ij,ij->i", vectors, vectors)
            is_match = (
                dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
                >= self.threshold
            )
            left, right = left[is_match], right[is_match]
            neighbour_copies = tile["copies"].to_numpy()[np.r_[right, left]]
            link_counts.append(
                np.bincount(np.r_[left, right], neighbour_copies, len(tile))
            )
            roots.append(
                tile["vec_id"].to_numpy()[_find_component_roots(len(tile), left, right)]
            )
        n_links = np.concatenate(link_counts).astype(np.int64)
        yield batch["row"], batch["vec_id"], np.concatenate(roots), n_links


def _encode_vectors(rows: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Deduplicate and encode vectors. ``group`` identifies a vector's core, or else its ``row``."""
    aggregates = F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    distinct_vectors = rows.groupBy("embedding").agg(*aggregates)
    schema = StructType([*distinct_vectors.schema, *StructType.fromDDL(_CODE_SCHEMA)])
    return stored(
        map_batches(distinct_vectors, search.encode, schema)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("group", F.expr("if(core > 0, -core, row)"))
    )


def _find_links(
    encoded: DataFrame, search: _SimilaritySearch, chunk_rows: int
) -> DataFrame:
    """Return the cross-group links verified by ``_SimilaritySearch.confirm`` across all tiles."""
    buckets = F.posexplode("buckets").alias("table", "bucket")
    bucket_members = encoded.select(
        "row", "group", "dimension", "code", "factors", buckets
    )
    tiles = assign_tiles(bucket_members, "row", chunk_rows).drop("bucket")
    candidates = map_groups(tiles, "tile", [], search.screen, _TILE_ASSIGNMENT_SCHEMA)
    candidate_vectors = candidates.join(encoded.drop("buckets"), "row")
    return stored(
        map_groups(candidate_vectors, "tile", ["vec_id"], search.confirm, _LINK_SCHEMA)
    )


def _summarize_vector_links(encoded: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct vector's ``n_links`` and ``original`` (min id of its core or copies)."""
    link_counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    core_aggregates = F.min("vec_id").alias("core_id"), F.sum("copies").alias(
        "core_rows"
    )
    # Safe to broadcast: the sample size bounds the number of cores.
    cores = F.broadcast(
        encoded.filter("core > 0").groupBy("core").agg(*core_aggregates)
    )
    with_counts = encoded.join(link_counts, "row", "left").join(cores, "core", "left")
    return with_counts.selectExpr(
        "embedding",
        "coalesce(core_id, vec_id) AS original",
        "coalesce(n_links, 0) + coalesce(core_rows, copies) - 1 AS n_links",
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    confidence: float = 5.0,
    bucket_rows: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest reachable id) and ``kept`` for each row. There are no false positives. A pair exactly
    at the threshold shares no bucket with probability ``miss_rate``, and is filtered out only if
    its estimate is more than ``confidence`` standard deviations too low. Buckets hold about
    ``bucket_rows`` vectors.

    Rows are never linked if their id is null, or if their vector is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions never link. Duplicate rows link to
    each other, and rows with the same id share a component. Empty input produces empty output.
    Other columns are ignored, regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    n_rows, chunk_rows = rows.count(), 2 * bucket_rows
    masks = table_masks(
        (n_rows // bucket_rows).bit_length(), threshold, miss_rate, seed
    )
    centres = _find_dense_cluster_centres(
        valid_rows, threshold, chunk_rows / max(n_rows, 1)
    )
    search = _SimilaritySearch(threshold, confidence, masks, centres, seed)
    encoded = _encode_vectors(valid_rows, search)
    links = _find_links(encoded, search, chunk_rows)

    n_links = F.coalesce(
        F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)
    )
    row_summary = rows.join(
        _summarize_vector_links(encoded, links), "embedding", "left"
    )
    row_summary = stored(
        row_summary.select("vec_id", "original", n_links.alias("n_links"))
    )
    edges = links.select("vec_id", "root").union(
        row_summary.select("vec_id", "original")
    )
    return with_components(
        row_summary.drop("original"), "vec_id", connected_components(edges)
    )
