"""Byte and word representations of Arrow text batches, and helpers for mapping over batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfline.llm.arrays import lengths_to_bounds, slice_by_size
from shelfline.llm.frames import map_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays can be up to 100x the size of the text, so tasks process small sub-batches.
_BATCH_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 64


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the segment offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer((bounds * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


class ByteBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        encoded = as_bytes(texts)
        self.codes = np.frombuffer(b"".join(encoded), np.uint8)
        self.bounds = lengths_to_bounds(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )

    def hashes(self) -> np.ndarray:
        """Return the byte values, which serve as hashes that are stable across batches."""
        return self.codes

    def join(self, positions: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Concatenate the bytes at ``positions`` into texts of the given lengths."""
        return to_binary_array(self.codes[positions], lengths_to_bounds(lengths))


class WordBatch:
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(
            texts.cast(pa.string(), safe=False).fill_null("")
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )
        return hashes[self.codes]

    def join(self, positions: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Join the words at ``positions`` with single spaces into texts of ``lengths`` words."""
        words = to_list_array(
            self.vocabulary.take(self.codes[positions]), lengths_to_bounds(lengths)
        )
        return pc.binary_join(words, " ").cast(pa.binary())


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield sub-batches with about ``target_bytes`` of ``text``. A single text is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in slice_by_size(sizes, target_bytes):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``text``, returning one row per document.

    The result has the ``keep`` columns followed by the ``output_ddl`` columns returned by ``func``.
    """
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(output_ddl)])

    def process_batches(batches):
        for batch in split_batches(batches):
            yield *batch.select(list(keep)).columns, *func(batch["text"])

    return map_batches(docs.select(*keep, "text"), process_batches, schema)
