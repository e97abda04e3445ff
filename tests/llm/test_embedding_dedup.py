"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.llm import queries
from shelfline.llm.binary_codes import Codebook
from shelfline.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import normalize_rows, find_connected_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_with_cosine(vector, cosine, rng):
    noise = rng.normal(size=len(vector))
    orthogonal = l2_normalize(noise - (noise @ vector) * vector)
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal


def make_test_embeddings():
    """Build singletons, pairs just above and below the threshold, copies, two clusters and a chain."""
    rng = np.random.default_rng(3)
    vectors = list(l2_normalize(rng.normal(size=(150, 64))))
    vectors += [
        make_vector_with_cosine(vectors[n], (0.9501, 0.9499)[n % 2], rng)
        for n in range(80)
    ]
    vectors += [vectors[100]] * 30 + [vectors[100] * 7]
    vectors += [
        make_vector_with_cosine(vectors[100], 0.999 - n / 5000, rng) for n in range(120)
    ]
    vectors += [make_vector_with_cosine(vectors[101], 0.975, rng) for _ in range(90)]
    for _ in range(12):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.96, rng))
    return list(
        zip(rng.permutation(len(vectors)).tolist(), np.array(vectors, np.float32))
    )


def deduplicate_brute_force(rows):
    unit_vectors = l2_normalize(np.array([vector for _, vector in rows], np.float64))
    pairs = [
        (rows[a][0], rows[b][0])
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.95)
        if a != b
    ]
    degrees = Counter(a for a, _ in pairs)
    component_ids = find_connected_components(pairs)
    return normalize_rows(
        (
            vec_id,
            degrees[vec_id],
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, _ in rows
    )


def table(rows, element_type=pa.float32()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(element_type))
    return pa.table(
        {"vec_id": ids, "embedding": vectors, "row": ids, "n_links": ids, "kept": ids}
    )


def test_matches_brute_force_with_split_buckets(session):
    result = find_embedding_duplicates(
        session.createDataFrame(table(make_test_embeddings())), bucket_rows=12
    )
    assert normalize_rows(result.collect()) == deduplicate_brute_force(
        make_test_embeddings()
    )


def test_report_matches_brute_force_on_stored_embeddings(spark, tmp_path):
    pq.write_table(table(make_test_embeddings()), tmp_path / "embeddings.parquet")
    result = queries.embedding_groups(spark, str(tmp_path))
    assert normalize_rows(result.collect()) == deduplicate_brute_force(
        make_test_embeddings()
    )


def test_handles_edge_case_vectors_and_ids(session):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
        (None, [0.0, 1.0]),
        (24, [2.0]),
        (25, [3.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)] + [
        (23, 1, 23, True)
    ] * 2
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    result = find_embedding_duplicates(
        session.createDataFrame(table(rows, pa.float64()))
    )
    assert normalize_rows(result.collect()) == normalize_rows(expected)


def test_empty_input_returns_no_rows(session):
    assert find_embedding_duplicates(session.createDataFrame(table([]))).collect() == []


@pytest.mark.parametrize(
    ("dimension", "cosine"), [(64, 0.95), (64, 0.0), (130, 0.6), (8, 0.6)]
)
def test_cosine_estimates_are_unbiased_and_within_error_bound(dimension, cosine):
    axis = np.eye(dimension)[0]
    pair = np.array(
        [axis, make_vector_with_cosine(axis, cosine, np.random.default_rng(0))]
    )
    z_scores = []
    for seed in range(200):
        codebook = Codebook(dimension, seed)
        codes, factors = codebook.encode(pair)
        error = codebook.estimates(codes, factors) - cosine
        z_scores.append((error / codebook.deviations(factors, cosine))[0, 1])
    assert abs(np.mean(z_scores)) < 0.2 and 0.6 < np.std(z_scores) < 1.1
