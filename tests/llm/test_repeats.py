"""Test byte- and word-level substring deduplication against brute-force window counts."""

import os
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.arrays import window_ranks
from shelfline.llm.fragments import WindowScheme, build_bounded_buckets
from shelfline.llm.substring_dedup import remove_repeated_words
from shelfline.llm.suffix_dedup import lcp_array, remove_repeated_bytes, suffix_array
from shelfline.llm.texts import WordBatch
from tests.llm.corpus import (
    documents,
    replace_random_words,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    split_words,
)


def remove_repeats_brute_force(sequences, width):
    """Yield (length, removed count, removed spans, retained tokens) for each sequence."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    for seq, seq_windows in zip(sequences, windows):
        removed = np.zeros(len(seq), bool)
        for start, window in enumerate(seq_windows):
            if counts[window] > 1:
                removed[start : start + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(seq)), removed.item)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(seq, removed.tolist()) if not is_removed
        ]
        yield len(seq), int(removed.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], retained


def remove_repeated_bytes_brute_force(rows, width):
    results = remove_repeats_brute_force(
        [(text or "").encode() for _, text in rows], width
    )
    return [
        (row[0], *result[:3], bytes(result[3])) for row, result in zip(rows, results)
    ]


def remove_repeated_words_brute_force(rows, width):
    results = remove_repeats_brute_force(
        [tuple(split_words(text)) for _, text in rows], width
    )
    return [
        (row[0], *result[:3], " ".join(result[3])) for row, result in zip(rows, results)
    ]


def collect_results(df):
    return normalize_rows(
        (*row[:3], list(map(tuple, row[3])), row[4]) for row in df.collect()
    )


def make_texts_with_passage(passage, count):
    return [
        f"{generate_text(f'a{n}', 40)} {passage} {generate_text(f'b{n}', 40)}"
        for n in range(count)
    ]


def make_test_corpus():
    original = generate_text("original", 300)
    passage = generate_text("inner", 50)
    words = generate_text("halves", 40).split(" ")
    digits = "".join(map(str, range(100, 300)))
    texts = [
        original,
        original,
        replace_random_words(original, 4, 1),
        original.replace(" ", " \n"),
    ]
    texts += [f"{passage} and {passage}", "a" * 201, "b" * 200, "ho " * 700, "hi " * 35]
    texts += [" ".join(words), " ".join(words[:20]), " " + " ".join(words[20:])]
    texts += [f"{sep}{digits[:200]}{sep}{digits[300:499]}{sep}" for sep in "éè"]
    texts += [
        f"{n} {generate_text('exact', 35)} {n} {generate_text('short', 34)} {n}"
        for n in "xy"
    ]
    return [
        *enumerate(texts + make_texts_with_passage(generate_text("shared", 55), 30)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(("width", "bucket_fragments"), [(200, 1000), (23, 4)])
def test_removes_repeated_bytes(session, width, bucket_fragments):
    result = remove_repeated_bytes(
        documents(session, make_test_corpus()), width, bucket_fragments
    )
    assert collect_results(result) == normalize_rows(
        remove_repeated_bytes_brute_force(make_test_corpus(), width)
    )


@pytest.mark.parametrize(("width", "bucket_fragments"), [(35, 4), (1, 1000)])
def test_removes_repeated_words(session, width, bucket_fragments):
    result = remove_repeated_words(
        documents(session, make_test_corpus()), width, bucket_fragments
    )
    assert collect_results(result) == normalize_rows(
        remove_repeated_words_brute_force(make_test_corpus(), width)
    )


def test_frequent_passage_is_split_into_bounded_buckets(session):
    rows = list(enumerate(make_texts_with_passage(generate_text("line", 30), 200)))
    docs = documents(session, rows).selectExpr(
        "doc_id", "text", "0L AS text_hash", "CAST(NULL AS array<long>) AS lone"
    )
    fragments = build_bounded_buckets(
        docs, WindowScheme(WordBatch, 35, window_ranks), 10
    ).collect()
    assert max(Counter(row.minimiser for row in fragments).values()) <= 10
    assert sum(
        row.copies * (len(row.text.split()) - 34) for row in fragments
    ) == 200 * (110 - 34)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(session, remove):
    assert remove(documents(session, [])).collect() == []


def test_queries_hash_retained_text(spark, shop_dir):
    rows = stored_rows(shop_dir)
    assert normalize_rows(
        queries.repeated_bytes(spark, shop_dir).collect()
    ) == normalize_rows(
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest())
        for row in remove_repeated_bytes_brute_force(rows, 200)
    )
    assert normalize_rows(
        queries.repeated_words(spark, shop_dir).collect()
    ) == normalize_rows(
        (*row[:3], sha256(row[4].encode()).hexdigest())
        for row in remove_repeated_words_brute_force(rows, 35)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9]), min_size=1),
    st.data(),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, data):
    text = b"".join(parts)
    limit = data.draw(st.integers(1, len(text)))
    codes = np.frombuffer(text, np.uint8)
    order = suffix_array(codes)
    suffixes = [text[start:] + text[:start] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(codes[order - 1], limit).tolist() == [0, *expected_lcp]


@given(st.lists(st.integers(0, 2)), st.integers(2, 40))
def test_window_ranks_follow_lexicographic_order(symbols, width):
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    ranks = window_ranks(np.array(symbols, np.int32), width)
    assert ranks.tolist() == [sorted(set(windows)).index(window) for window in windows]
