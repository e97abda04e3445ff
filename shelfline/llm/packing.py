"""Pack tokenized documents into training sequences, splitting only those that are too long.

``tokenize_and_split`` produces tokenized pieces, ``pack_pieces`` assigns each piece a sequence and
offset, and ``assemble_sequences`` concatenates the token ids of each sequence.
"""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges
from shelfline.llm.bin_completion import complete_bins
from shelfline.llm.frames import map_batches, stored
from shelfline.llm.texts import to_binary_array, split_batches
from shelfline.llm.tokens import ChunkTokenizer, require_byte_level

_PLACEMENT_SCHEMA = "sequence_id long, offset long"
# Larger batches contain more repeated words, and each distinct word is looked up only once.
_BATCH_BYTES = 2 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces of at most ``max_tokens``.

    ``tokenizer_path`` is the local JSON file of a byte-level BPE tokenizer. Returns ``doc_id``,
    ``piece`` (zero-based), its ``start`` and ``length`` in tokens, and its ``ids`` as little-endian
    32-bit integers. Only a document's first piece may be shorter than ``max_tokens``.

    Null or empty text produces only the EOS token, and long texts are not truncated. Rows are
    processed independently, so document ids may be null or duplicated. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level(tokenizer_json)

    def tokenize(batches):
        tokenizer = ChunkTokenizer(tokenizer_json)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, counts = tokenizer.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            n_pieces = counts // max_tokens + 1
            first_length = counts % max_tokens + 1
            rows = segment_ids(n_pieces)
            pieces = concat_ranges(0, n_pieces)
            lengths = np.where(pieces == 0, first_length[rows], max_tokens)
            starts = first_length[rows] + pieces * max_tokens - lengths
            packed_ids = to_binary_array(ids, lengths_to_bounds(lengths))
            yield batch["doc_id"].take(rows), pieces.astype(
                np.int32
            ), starts, lengths, packed_ids

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pack_pool(pool: pa.Table, max_tokens: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one pool, breaking ties between pieces of equal length by row hash (``draw``)."""
    pool = pool.sort_by("draw")
    lengths = pool["length"].to_pylist()
    if not 1 <= min(lengths) <= max(lengths) <= max_tokens:
        raise ValueError(f"Pieces must have from 1 to {max_tokens} tokens")
    slots_by_length = defaultdict(list)
    bins = complete_bins(lengths, max_tokens, steps_per_piece * max(len(lengths), 1000))
    for sequence_id, bin_lengths in enumerate(bins, pool["pool"][0].as_py() << 32):
        offset = 0
        for length in bin_lengths:
            slots_by_length[length].append((sequence_id, offset))
            offset += length
    sequence_ids, offsets = zip(*(slots_by_length[length].pop() for length in lengths))
    return pa.table(
        {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    pool_pieces: int = 16384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Bin-pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each packed by bin completion
    with a search budget of ``steps_per_piece``. Pieces in a sequence are contiguous. The row hash
    breaks ties between equal lengths, so the result does not depend on input partitioning, except
    that heavily duplicated rows are salted across pools by file and row index. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Empty input
    returns no rows.
    """
    df = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    df = stored(df.withColumn("draw", F.xxhash64("row")))
    n_pools = max(1, -(-df.count() // pool_pieces))
    hot_keys = stored(
        df.groupBy("draw").count().filter(F.col("count") > pool_pieces // 16 + 1)
    )
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    pool_key = F.when(F.col("count").isNotNull(), F.col("by_place")).otherwise(
        F.col("draw")
    )
    schema = StructType([df.schema["row"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return (
        df.withColumn("by_place", position_hash)
        .join(hot_keys, "draw", "left")
        .select("row", "length", "draw", F.pmod(pool_key, F.lit(n_pools)).alias("pool"))
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, max_tokens, steps_per_piece), schema
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, ``length`` and document offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        concatenated_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
