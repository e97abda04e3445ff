"""Tests for source mixing: targets against manual and SQL results, thresholds against hash order."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfline.llm import queries, queries_sql
from shelfline.llm.mixing import mix_counts, mix_sources, rotating_weights
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.sql_check import assert_matches_sql


def test_targets_match_reference_sql(spark, shop_dir):
    result = queries.source_mix(spark, shop_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_matches_sql(result, queries_sql.SOURCE_TARGETS, shop_dir)


def test_thresholds_select_hash_ordered_prefix_closest_to_target(session):
    sources = ["Z"] * 3000 + ["a"] * 10 + ["b"] * 300 + ["é"] * 600 + [None] * 400
    docs_df = documents(
        session, [(n, "w " * (1 + n % 10)) for n in range(len(sources))], sources
    )
    hashes = docs_df.select(
        "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(42), "doc_id", "text"), 4)
    )
    hashes, rows_by_source = dict(hashes.collect()), defaultdict(list)
    for row in sorted(
        mix_counts(docs_df, rotating_weights).collect(), key=lambda r: hashes[r.doc_id]
    ):
        rows_by_source[row.source].append(row)

    # The excess from a and b also caps the null source; the two weight-1 sources split the rest.
    uncapped_target = (4310 - 3 * (10 + 300 + 400)) * 5.5 / 2
    targets = {
        "Z": uncapped_target,
        "a": 165,
        "b": 4950,
        "é": uncapped_target,
        None: 6600,
    }
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    for source, rows in rows_by_source.items():
        copies = [row.copies for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 3
        )
        prefix_sums = accumulate([row.size for row in rows] * 3)
        min_error = min(
            abs(word_count - round(targets[source])) for word_count in prefix_sums
        )
        assert abs(sum(row.taken for row in rows) - round(targets[source])) == min_error


def test_mixes_are_nested_and_match_copy_counts(session):
    rows = (
        [(n, generate_text(n, 5 + n % 30)) for n in range(300)]
        + [(400, None), (401, " ")]
        + make_edge_case_rows()
    )
    sources = (
        ["web", "books", "spam"] * 100
        + ["blank"] * 2
        + [None] * len(make_edge_case_rows())
    )
    docs_df = documents(session, rows, sources)
    weights = {"web": 1, "books": 4, "blank": 1, None: 30}
    counts = mix_counts(docs_df, weights, share=0.6).collect()
    assert Counter(row.size for row in counts) == Counter(
        len(split_words(text)) for _, text in rows
    )
    assert {row.copies for row in counts if row.source in ("spam", "blank")} == {0}

    large_mix = Counter(
        mix_sources(docs_df.repartition(5), weights, share=0.6).collect()
    )
    small_mix = Counter(mix_sources(docs_df, weights, share=0.2).collect())
    assert (
        small_mix and small_mix < large_mix and set(large_mix) <= set(docs_df.collect())
    )
    expected_copies = Counter(row.doc_id for row in counts for _ in range(row.copies))
    assert Counter(row.doc_id for row in large_mix.elements()) == expected_copies


def test_empty_input_returns_no_rows(session):
    assert mix_counts(documents(session, []), rotating_weights).collect() == []
