"""Tests for MinHash deduplication against brute-force pairwise comparison of shingle sets."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfline.llm import queries
from shelfline.llm.components import connected_components
from shelfline.llm.minhash_dedup import (
    drop_near_duplicates,
    half_keys_needed,
    near_duplicates,
)
from shelfline.llm.tiles import assign_tiles
from tests.llm.corpus import (
    documents,
    replace_random_words,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    stored_rows,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def deduplicate_brute_force(rows, shingle_size):
    shingled_docs = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    component_ids = find_connected_components(
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(valid_docs, 2)
        if 180 * len(shingles_a & shingles_b)
        >= 80 * (len(shingles_a) + len(shingles_b))
    )
    return normalize_rows(
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    )


def make_test_corpus():
    """Build duplicates, borderline variants, a chain, and pairs at and just below the threshold."""
    original = generate_text("original", 200)
    chain_words = generate_text("chain", 400).split(" ")
    texts = [original] * 20 + [original.upper(), original.replace(" ", "\t")]
    texts += [
        replace_random_words(generate_text("cloud", 200), 2 + n % 9, n)
        for n in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        generate_text("edge", 101),
        generate_text("edge", 81),
        generate_text("under", 101),
        generate_text("under", 80),
    ]
    texts += [
        f"{generate_text('header', 40)} {generate_text(n, 12)}" for n in range(30)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -5), *make_edge_case_rows()]


def test_duplicate_groups_match_brute_force(session):
    result = near_duplicates(
        documents(session, make_test_corpus()), shingle_words=2, chunk_rows=8
    )
    assert normalize_rows(result.collect()) == deduplicate_brute_force(
        make_test_corpus(), 2
    )


def test_keeps_one_row_per_group_and_preserves_columns(session):
    docs_df = documents(session, make_test_corpus())
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    expected_ids = {
        row[0] for row in deduplicate_brute_force(make_test_corpus(), 5) if row[3]
    }
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*expected_ids, None]
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_report_matches_brute_force_on_stored_documents(spark, shop_dir):
    result = queries.near_duplicate_groups(spark, shop_dir)
    assert normalize_rows(result.collect()) == deduplicate_brute_force(
        stored_rows(shop_dir), 2
    )


def test_bucket_keys_and_texts_are_never_broadcast(session, written_plans):
    near_duplicates(documents(session, make_test_corpus()), shingle_words=2)
    plans = "".join(written_plans)
    assert (
        "SortMergeJoin [bucket#" in plans and "BroadcastHashJoin [bucket#" not in plans
    )
    assert not re.search(
        r"BroadcastExchange.*\n(.*- (Project|Filter).*\n)*.*FileScan.*text#", plans
    )


def test_hash_table_count_is_quadratic_in_minhash_count():
    num_half_keys = half_keys_needed(0.8, 3, 1e-4)
    assert (num_half_keys * 3, len(list(combinations(range(num_half_keys), 2)))) == (
        51,
        136,
    )


def test_finds_all_pairs_exactly_at_threshold(spark):
    seeds = [n for n in range(1000) if len(shingles(generate_text(n, 51), 2)) == 50]
    rows = [
        (2 * n + is_truncated, generate_text(n, 51 - 10 * is_truncated))
        for n in seeds
        for is_truncated in (0, 1)
    ]
    result = near_duplicates(documents(spark, rows), shingle_words=2).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in result)


def test_rejects_zero_threshold(session):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(documents(session, []), threshold=0)


def test_connected_components_of_path_star_and_random_graphs(session):
    rng = random.Random(1)
    shuffled_ids = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(2999, n) for n in range(2000, 2100)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    result = connected_components(
        session.createDataFrame([*edges, (None, 7)], "a long, b long")
    )
    expected = [
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    ]
    assert normalize_rows(result.collect()) == normalize_rows(expected)


def test_tiles_are_bounded_and_cover_each_cross_group_pair_once(session):
    groups = [0] * 300 + list(range(1, 41))
    rows = [(7, n, group) for n, group in enumerate(groups)] + [
        (8, n, 0) for n in range(300)
    ]
    members_df = session.createDataFrame(rows, "bucket long, id long, group long")
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, "id", 20).orderBy("id").collect():
        tiles[row.tile].append(row)
    candidate_pairs = [
        (a, b)
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.side == -b.side
    ]
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(340), 2) if groups[a] != groups[b]
    ]
    assert sorted((a.id, b.id) for a, b in candidate_pairs) == cross_group_pairs
    assert max(map(len, tiles.values())) < 70
