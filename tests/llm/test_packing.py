"""Test tokenization against the reference tokenizer, packing against brute force, and round trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import queries
from shelfline.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from shelfline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from shelfline.llm.tokens import ChunkTokenizer
from tests.llm.corpus import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u2003\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\0éß語🙂.'7a",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def chunked():
    return ChunkTokenizer(Path(queries.default_tokenizer()).read_text(encoding="utf-8"))


def find_min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:index], load + lengths[0], *loads[index + 1 :])))
        for index, load in enumerate((*loads, 0))
        if load + lengths[0] <= capacity
    }
    return min(
        find_min_bin_count(lengths[1:], capacity, candidate) for candidate in candidates
    )


def chunk_documents(rows, encode, max_tokens):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        stops = range(len(ids), 0, -max_tokens)[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_chunk_tokenizer_matches_reference(plain, chunked, texts):
    ids, counts = chunked.encode(pa.array(texts, pa.string()))
    ids_by_text = np.split(ids, np.cumsum(counts)[:-1])
    assert [text_ids.tolist() for text_ids in ids_by_text] == [
        plain(text) for text in texts
    ]


def test_character_classification_matches_reference(plain, chunked):
    text = "".join(f" a{c}'s 1{c}2 .{c}{c}. {c} x" for c in map(chr, range(0x900)))
    assert chunked.encode(pa.array([text]))[0].tolist() == plain(text)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 21) | st.integers(4, 10), min_size=1, max_size=9))
def test_small_packings_are_optimal(lengths):
    bins = complete_bins(lengths, 21, steps=10**6)
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(lengths)
    assert max(map(sum, bins)) <= 21
    assert (
        bin_count_lower_bound(lengths, 21)
        <= len(bins)
        == find_min_bin_count(lengths, 21)
    )


def test_bin_completion_finds_perfect_packings_missed_by_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(40):
        pairs = [(rng.randint(25, 40), rng.randint(25, 40)) for _ in range(6)]
        lengths = [size for a, b in pairs for size in (a, b, 100 - a - b)]
        assert len(complete_bins(lengths, 100, steps=10**6)) == 6
        assert complete_bins(lengths, 100, steps=0) == best_fit_decreasing(lengths, 100)
        improved_count += len(best_fit_decreasing(lengths, 100)) > 6
    assert improved_count > 30


def test_documents_round_trip_through_packed_sequences(session, plain):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (60 + n, " a" * (126 + n)) for n in range(3)
    ]
    rows += make_edge_case_rows()
    pieces = tokenize_and_split(
        documents(session, rows), queries.default_tokenizer(), max_tokens=128
    )
    packed = pack_pieces(pieces, max_tokens=128, pool_pieces=1000)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    packed = packed.collect()
    assert max(sequence_lengths(packed)) == 128
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in packed
    ]
    assert normalize_rows(unpacked) == normalize_rows(chunk_documents(rows, plain, 128))


def test_packing_is_independent_of_partitioning_and_spreads_duplicates_across_pools(
    session,
):
    pieces = session.range(600).selectExpr(
        "id AS pool", "id % 90 + 1 AS length", "0 AS offset"
    )
    packings = [
        pack_pieces(pieces.repartition(n), 100, pool_pieces=100).collect()
        for n in (1, 5)
    ]
    assert normalize_rows(packings[0]) == normalize_rows(packings[1])

    duplicates = pack_pieces(
        session.range(600).selectExpr("9L AS length"), 100, pool_pieces=100
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in duplicates.collect()).values())
        < 160
    )


def test_packed_pieces_query_packs_stored_documents_optimally(spark, shop_dir, plain):
    packed = queries.packed_pieces(spark, shop_dir).collect()
    pieces = list(chunk_documents(stored_rows(shop_dir), plain, 2048))
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert normalize_rows(row[:5] for row in packed) == normalize_rows(expected)
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 2048 and len(lengths) == bin_count_lower_bound(
        [p[3] for p in pieces], 2048
    )


def test_empty_input_returns_no_rows(session):
    assert queries.pack_with_checksums(documents(session, [])).collect() == []


def test_rejects_lossy_tokenizer(session):
    lowercase_tokenizer_path = Path(queries.default_tokenizer()).with_name(
        "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(documents(session, []), str(lowercase_tokenizer_path))
