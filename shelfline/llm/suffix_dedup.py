"""Byte-level substring deduplication using interval expansion on a Burrows-Wheeler transform (BWT).

Spark partitions the corpus into small shards so that all occurrences of a substring are co-located
(see ``fragments``). Each shard's longest common prefix (LCP) array is computed from its BWT alone,
shortest prefixes first (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform", 2013). Expansion stops at the minimum match
length: adjacent suffixes not distinguished by then share a prefix of at least that length.
"""

import numpy as np
from pyspark.sql import DataFrame

from shelfline.llm.arrays import run_start_mask, segment_ids, concat_ranges
from shelfline.llm.fragments import WindowScheme, remove_repeated_windows
from shelfline.llm.texts import ByteBatch


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the cyclic suffix array of a byte string, where suffixes wrap around to the start.

    Suffixes are sorted by their first eight bytes, then only ties are re-sorted by the ranks of the
    suffixes that follow.
    """
    size, depth = len(text), 8
    keys = np.ndarray(size, ">u8", np.resize(text, size + depth), strides=1).astype(
        np.uint64
    )
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    ranks_per_key = min(63 // size.bit_length(), 4)
    while True:
        by_key = np.argsort(keys)
        order[tied] = order[tied[by_key]]
        is_run_start = run_start_mask(keys[by_key])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(tied) or depth >= size:
            return order
        keys, starts = 0, order[tied]
        for step in range(ranks_per_key):
            keys = keys * size + ranks.take(starts + step * depth, mode="wrap")
        depth *= ranks_per_key


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The queue holds intervals of suffixes that share a prefix of the current length. Prepending a
    byte to the prefix maps its interval to another (a backward search step). If no shorter prefix's
    interval ended at the same boundary, the LCP across that boundary equals the current length.
    """
    size = len(bwt)
    by_byte = np.argsort(bwt, kind="stable")
    occurrence_keys = bwt[by_byte].astype(np.int64) * size + by_byte
    lf_mapping = np.empty(size, np.int64)
    next_occurrence = np.empty(size, np.int64)
    lf_mapping[by_byte] = np.arange(size)
    next_occurrence[by_byte] = np.roll(
        np.where(run_start_mask(bwt[by_byte]), size, by_byte), -1
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for length in range(max_lcp):
        rows = concat_ranges(starts, stops - starts)
        interval_ids = segment_ids(stops - starts)
        last_occurrences = np.flatnonzero(next_occurrence[rows] >= stops[interval_ids])
        stops = lf_mapping[rows[last_occurrences]] + 1
        is_new = lcp[stops] == max_lcp
        stops = stops[is_new]
        new_idx = last_occurrences[is_new]
        if not len(new_idx):
            break
        lcp[stops] = length
        prev_bytes = bwt[rows[new_idx]].astype(np.int64)
        starts = np.searchsorted(
            occurrence_keys, prev_bytes * size + starts[interval_ids[new_idx]]
        )
    return lcp[:size]


def prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign the same class id to positions whose suffixes share their first ``length`` bytes."""
    order = suffix_array(text)
    class_ids = np.empty(len(text), np.int64)
    class_ids[order] = np.cumsum(lcp_array(text[order - 1], length) < length)
    return class_ids


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, bucket_fragments: int = 1000
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that is repeated in the corpus.

    All occurrences are removed, including the first and any repeats within a document. Matches
    never cross document boundaries. A shard receives at most ``bucket_fragments`` text fragments
    for any one shared passage.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` spans
    as byte offsets (``start``, exclusive ``end``) and ``kept_bytes``, which is binary because a
    span may end inside a multi-byte character.

    Null texts are treated as empty, and nothing is removed from texts shorter than ``min_length``.
    Long texts are not truncated. Each row is a separate document even if its id is null or
    duplicated, so duplicate rows count as repeats. Empty input returns no rows. Other columns are
    ignored regardless of their names.
    """
    scheme = WindowScheme(ByteBatch, min_length, prefix_classes)
    deduplicated = remove_repeated_windows(docs, scheme, bucket_fragments)
    return deduplicated.withColumnsRenamed({"n_units": "n_bytes", "kept": "kept_bytes"})
