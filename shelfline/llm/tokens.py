"""Byte-level BPE tokenization of text batches, encoding each distinct word only once.

A byte-level BPE tokenizer never merges a non-whitespace character with a following space. A text
can therefore be split into *chunks* at those boundaries, and the chunks' token ids concatenated.

``tokenizers`` is the reference implementation. Plain words in alphabetic scripts use ``tiktoken``
with the same vocabulary as a fast path, which gives identical ids in a quarter of the time.
"""

import json
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from shelfline.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from shelfline.llm.texts import ByteBatch, as_bytes, to_binary_array

TOKEN_ID = np.dtype("<u4")
_MAX_CACHED_CHUNKS = 1_000_000

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# The remaining bytes map, in order, to code points starting at 256.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])


def require_byte_level(tokenizer_json: str) -> None:
    """Raise unless the JSON defines a tokenizer that preserves bytes and splits before spaces."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE that leaves texts unchanged"
        )
    merges = (
        pair.split() if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    if (
        np.diff([config["model"]["vocab"][left + right] for left, right in merges]) <= 0
    ).any():
        raise ValueError(
            "The tokenizer must number its tokens in the order of their merges"
        )


def _ends_with_non_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each end offset is definitely not whitespace.

    In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    last, second_last, third_last = (
        data.take(end_offsets - n, mode="clip") for n in (1, 2, 3)
    )
    may_be_space = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    return np.where(last < 0x80, last > 0x20, ~may_be_space)


class ChunkTokenizer:
    """Batch tokenizer with a bounded cache of token ids per chunk."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_decoder = dict(enumerate(sorted(set(range(256)) - _PRINTABLE), 256))
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): n
            for token, n in vocab.items()
        }
        self.plain = tiktoken.Encoding(
            "plain words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        # The libraries' Unicode versions may classify characters of 3+ bytes differently.
        self.is_unusual = np.arange(256) >= 0xE0
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.is_unusual[token.content.encode()[0]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, chunks: list[bytes]) -> None:
        """Tokenize and cache new chunks. Plain chunks are encoded in one call, then split."""
        data = np.frombuffer(b"".join(chunks), np.uint8)
        sizes = np.fromiter(map(len, chunks), np.int64)
        bounds = lengths_to_bounds(sizes)
        is_plain = (data[bounds[:-1]] == 0x20) & _ends_with_non_whitespace(
            data, bounds[1:]
        )
        is_plain &= segment_sums(self.is_unusual[data], bounds) == 0
        plain_chunks = list(compress(chunks, is_plain.tolist()))
        ids = self.plain.encode_to_numpy(b"".join(plain_chunks).decode()).astype(
            TOKEN_ID
        )
        id_bounds = np.searchsorted(
            lengths_to_bounds(self.token_bytes[ids]), lengths_to_bounds(sizes[is_plain])
        )
        self.known.update(zip(plain_chunks, as_bytes(to_binary_array(ids, id_bounds))))
        for chunk in compress(chunks, (~is_plain).tolist()):
            encoded = self.tokenizer.encode(chunk.decode(), add_special_tokens=False)
            self.known[chunk] = np.array(encoded.ids, TOKEN_ID).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for a null text)."""
        batch = ByteBatch(texts)
        spaces = np.flatnonzero(batch.codes == 0x20)
        is_split = np.zeros(len(batch.codes) + 1, bool)
        is_split[batch.bounds] = is_split[
            spaces[_ends_with_non_whitespace(batch.codes, spaces)]
        ] = True
        chunk_bounds = np.flatnonzero(is_split)
        chunks = to_binary_array(batch.codes, chunk_bounds).dictionary_encode()

        if len(self.known) > _MAX_CACHED_CHUNKS:
            self.known.clear()
        unique_chunks = as_bytes(chunks.dictionary)
        encoded = list(map(self.known.get, unique_chunks))
        if cache_misses := [
            chunk for chunk, ids in zip(unique_chunks, encoded) if ids is None
        ]:
            self._learn(cache_misses)
            encoded = [
                ids or self.known[chunk] for chunk, ids in zip(unique_chunks, encoded)
            ]
        sizes = np.fromiter(map(len, encoded), np.int64) // TOKEN_ID.itemsize
        chunk_indices = chunks.indices.to_numpy()
        positions = concat_ranges(
            lengths_to_bounds(sizes)[chunk_indices], sizes[chunk_indices]
        )
        counts = segment_sums(
            sizes[chunk_indices], np.searchsorted(chunk_bounds, batch.bounds)
        )
        return np.frombuffer(b"".join(encoded), TOKEN_ID)[positions], counts
