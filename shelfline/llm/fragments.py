"""Exact substring deduplication: bucket a corpus's windows by minimiser and remove the duplicates.

A *window* is a fixed number of consecutive units (bytes or words) in one document. Its *minimiser*
is the minimum hash of its n-grams, so identical windows have the same minimiser. Consecutive
windows usually share a minimiser and are shuffled as one string: a super-k-mer, or *fragment*.

1. Count minimisers without shuffling text. If a minimiser occurs once, its windows are unique.
2. Extract the remaining fragments and deduplicate them, keeping a count of copies.
3. Split skewed minimiser buckets by fragmenting their text again with longer n-grams.
4. Index a few buckets at a time in each task and count every window exactly.

A window is a duplicate unless step 1 or 4 found it unique. A unique window has a single location,
which is carried through partial aggregation, so results are never joined back to the copies of a
frequent passage. Minimisers only partition the text: collisions add work but cannot change results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays
from shelfline.llm.frames import null_safe_join, map_batches, map_groups, stored
from shelfline.llm.texts import ByteBatch, WordBatch, split_batches, to_list_array

# Documents are keyed by id and text hash, so ids may be null or duplicated.
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_SPAN_SCHEMA = "doc_id long, text_hash long, span long"
_FRAGMENT_SCHEMA = (
    "doc_id long, text_hash long, start long, minimiser long, text binary, copies long"
)
_RESULT_SCHEMA = (
    "doc_id long, n_units long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)
_INDEX_BYTES, _RECUT_BYTES = 128 << 10, 64 << 10


class _MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser, located by row and batch offset."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    minimisers: np.ndarray
    is_periodic: np.ndarray


def _pack_spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each (start, count) span of windows into one long, which is cheap to collect."""
    return starts << 32 | counts


def _unpack_spans(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each document's list of spans into batch offsets and window counts."""
    packed = spans.flatten().to_numpy()
    row_offsets = np.repeat(
        bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return (packed >> 32) + row_offsets, packed & 0xFFFFFFFF


def _find_marked_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, offset within the row and length of each maximal run of true values."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    lasts = np.flatnonzero(mask & ~continues[1:])
    rows = np.searchsorted(bounds, starts, side="right") - 1
    return rows, starts - bounds[rows], lasts - starts + 1


@dataclass(frozen=True)
class WindowScheme:
    """The unit and width of a window, and the function used to identify identical windows.

    ``classify(codes, width)`` returns a class id for the window at each position. Identical windows
    get the same id.
    """

    units: type[ByteBatch] | type[WordBatch]
    width: int
    classify: Callable[[np.ndarray, int], np.ndarray]

    def gram_sizes(self) -> list[int]:
        """Return increasing n-gram sizes, up to the full width, which separates all windows."""
        return sorted(
            {max(1, int(self.width * fraction)) for fraction in (0.25, 0.75, 0.94, 1)}
        )

    def _starts(self, bounds: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(
            bounds[:-1], arrays.window_counts(bounds, self.width)
        )

    def _unlisted(
        self, bounds: np.ndarray, *excluded: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the row, start and stop of the text covered by each range of windows not excluded."""
        counts = arrays.window_counts(bounds, self.width)
        tails = bounds[:-1] + counts, np.diff(bounds) - counts
        offsets, lengths = np.hstack(
            [tails, *(_unpack_spans(spans, bounds) for spans in excluded)]
        )
        starts = np.sort(np.append(0, offsets + lengths))[:-1]
        stops = np.sort(offsets)
        starts, stops = starts[starts < stops], stops[starts < stops]
        return (
            np.searchsorted(bounds, starts, side="right") - 1,
            starts,
            stops + self.width - 1,
        )

    def _runs(self, units: ByteBatch | WordBatch, gram: int) -> _MinimiserRuns:
        gram_hashes = arrays.window_hashes(units.hashes(), gram)
        minimisers = arrays.window_minima(gram_hashes, self.width - gram + 1)
        ends = units.bounds[:-1] + arrays.window_counts(units.bounds, self.width)
        is_boundary = np.zeros(len(units.codes) + 1, bool)
        is_boundary[: len(minimisers)] = arrays.run_start_mask(minimisers)
        is_boundary[units.bounds] = is_boundary[ends] = True
        run_bounds = np.flatnonzero(is_boundary)
        # Only periodic text keeps a minimiser for longer than the window width. Split such runs.
        n_parts = -(-np.diff(run_bounds) // self.width)
        starts = (
            np.repeat(run_bounds[:-1], n_parts)
            + arrays.concat_ranges(0, n_parts) * self.width
        )
        counts = np.diff(starts, append=len(units.codes))
        rows = np.searchsorted(units.bounds, starts, side="right") - 1
        in_bounds = starts < ends[rows]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        # A run can only contain duplicate windows if its minimiser leaves the window and recurs.
        exits = np.flatnonzero(gram_hashes[: len(minimisers)] == minimisers)
        n_exits = np.searchsorted(exits, starts + counts - 1) - np.searchsorted(
            exits, starts
        )
        return _MinimiserRuns(
            rows, starts, counts, minimisers[starts].view(np.int64), n_exits > 0
        )

    def list_runs(self, batches):
        """Yield the location and minimiser of each run. A periodic run counts as two copies."""
        for batch in split_batches(batches):
            units = self.units(batch["text"])
            runs = self._runs(units, self.gram_sizes()[0])
            spans = _pack_spans(runs.starts - units.bounds[runs.rows], runs.counts)
            doc_keys = batch.select(_DOCUMENT_KEYS).take(runs.rows).columns
            yield *doc_keys, spans, runs.minimisers, 1 + runs.is_periodic

    def _cut(self, batch: pa.RecordBatch, gram: int) -> tuple:
        units = self.units(batch["text"])
        runs = self._runs(units, gram)
        lengths = runs.counts + self.width - 1
        return (
            *batch.select(_DOCUMENT_KEYS).take(runs.rows).columns,
            runs.starts + (batch["start"].to_numpy() - units.bounds[:-1])[runs.rows],
            runs.minimisers,
            units.join(arrays.concat_ranges(runs.starts, lengths), lengths),
            batch["copies"].take(runs.rows),
        )

    def cut_documents(self, batches, gram: int):
        """Split documents into fragments, skipping the unique runs in the ``lone`` column."""
        for batch in split_batches(batches):
            units = self.units(batch["text"])
            rows, starts, stops = self._unlisted(units.bounds, batch["lone"])
            passages = {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEYS},
                "start": starts - units.bounds[rows],
                "text": units.join(
                    arrays.concat_ranges(starts, stops - starts), stops - starts
                ),
                "copies": np.ones(len(rows), np.int64),
            }
            yield self._cut(pa.record_batch(passages), gram)

    def cut_again(self, batches, gram: int):
        """Split existing fragments into shorter ones."""
        return (
            self._cut(batch, gram) for batch in split_batches(batches, _RECUT_BYTES)
        )

    def find_unique(self, fragments: pa.RecordBatch):
        """Yield the spans of windows that occur exactly once in a batch of complete buckets.

        Buckets that contain only duplicated fragments have no unique windows and are not indexed.
        """
        minimisers = fragments["minimiser"].to_numpy()
        copies = fragments["copies"].to_numpy()
        fragments = fragments.filter(np.isin(minimisers, minimisers[copies == 1]))
        bucket_starts = np.flatnonzero(
            arrays.run_start_mask(fragments["minimiser"].to_numpy())
        )
        bucket_bounds = np.append(bucket_starts, len(fragments))
        sizes = arrays.segment_sums(
            pc.binary_length(fragments["text"]).to_numpy(), bucket_bounds
        )
        for chunk in arrays.slice_by_size(sizes, _INDEX_BYTES):
            batch = fragments[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            units = self.units(batch["text"])
            starts = self._starts(units.bounds)
            classes = self.classify(units.codes, self.width)[starts]
            counts = arrays.window_counts(units.bounds, self.width)
            occurrences = np.bincount(
                classes, np.repeat(batch["copies"].to_numpy(), counts)
            )
            is_unique = np.zeros(len(units.codes), bool)
            is_unique[starts] = occurrences[classes] == 1
            rows, offsets, lengths = _find_marked_runs(is_unique, units.bounds)
            spans = _pack_spans(batch["start"].to_numpy()[rows] + offsets, lengths)
            yield *batch.select(_DOCUMENT_KEYS).take(rows).columns, spans

    def remove(self, batches):
        """Remove the text covered by windows that are in neither ``lone`` nor ``unique``."""
        for batch in split_batches(batches):
            units = self.units(batch["text"])
            rows, starts, stops = self._unlisted(
                units.bounds, batch["lone"], batch["unique"]
            )
            is_first = arrays.run_start_mask(rows) | (starts > np.roll(stops, 1))
            rows = rows[is_first]
            starts = starts[is_first]
            stops = stops[np.roll(is_first, -1)]
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            offsets = [starts - units.bounds[rows], stops - units.bounds[rows]]
            spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
            n_units = np.diff(units.bounds)
            n_removed = arrays.segment_sums(stops - starts, bounds)
            kept_starts = np.append(0, stops)
            positions = arrays.concat_ranges(
                kept_starts, np.append(starts, len(units.codes)) - kept_starts
            )
            kept_text = units.join(positions, n_units - n_removed)
            yield batch["doc_id"], n_units, n_removed, to_list_array(
                spans, bounds
            ), kept_text


def _merge_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The other columns are only meaningful when the total is 1."""
    locations = [
        F.min(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *locations)


def _collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    by_document = (
        spans.select(*_DOCUMENT_KEYS, "span")
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
    )
    return stored(by_document.agg(F.collect_list("span").alias(output_col)))


def build_bounded_buckets(
    df: DataFrame, scheme: WindowScheme, max_bucket_size: int
) -> DataFrame:
    """Split documents into distinct fragments, with at most ``max_bucket_size`` per minimiser.

    All occurrences of a window share a minimiser, so either all of them are split again or none is.
    """
    completed, split_fn = [], scheme.cut_documents
    for gram in scheme.gram_sizes():
        fragments = map_batches(df, partial(split_fn, gram=gram), _FRAGMENT_SCHEMA)
        fragments = stored(_merge_duplicates(fragments, "minimiser", "text"))
        bucket_sizes = fragments.groupBy("minimiser").count()
        hot_keys = stored(bucket_sizes.filter(F.col("count") > max_bucket_size))
        if gram == scheme.width or hot_keys.isEmpty():
            break
        completed.append(fragments.join(hot_keys, "minimiser", "left_anti"))
        df = fragments.join(hot_keys, "minimiser", "left_semi")
        split_fn = scheme.cut_again
    return reduce(DataFrame.unionByName, completed, fragments)


def remove_repeated_windows(
    docs: DataFrame, scheme: WindowScheme, max_bucket_size: int
) -> DataFrame:
    """Remove all text covered by windows that occur more than once in the corpus.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the ``removed`` spans and the remaining text
    (``kept``) for each input row.
    """
    if scheme.width < 1:
        raise ValueError("A window needs at least one unit")
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    runs = map_batches(
        docs, scheme.list_runs, f"{_SPAN_SCHEMA}, minimiser long, copies long"
    )
    unique_runs = _collect_spans_by_document(
        _merge_duplicates(runs, "minimiser").filter("copies = 1"), "lone"
    )
    docs = null_safe_join(docs, unique_runs, _DOCUMENT_KEYS, "left")

    fragments = build_bounded_buckets(docs, scheme, max_bucket_size)
    unique_spans = map_groups(
        fragments, "minimiser", [], scheme.find_unique, _SPAN_SCHEMA
    )
    docs = null_safe_join(
        docs, _collect_spans_by_document(unique_spans, "unique"), _DOCUMENT_KEYS, "left"
    )
    return map_batches(docs, scheme.remove, _RESULT_SCHEMA)
