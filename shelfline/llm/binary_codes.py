"""Binary quantization of randomly rotated vectors for unbiased cosine similarity estimation.

A unit vector ``x`` is randomly rotated and quantized to the nearest hypercube vertex ``c``, which
takes one bit per dimension. Given the stored correction factor ``f = <c, x>``, ``c / f`` equals
``x`` plus an error of known norm ``sqrt(1 / f**2 - 1)`` in a uniformly random direction orthogonal
to ``x`` (Gao and Long, "RaBitQ", SIGMOD 2024).

Each vector is encoded under two independent rotations. One vector's first code and another's second
have independent errors, so their inner product is unbiased even though both sides are quantized.
"""

from math import acos, comb, pi

import numpy as np

_MIN_BITS = 128
# LSH keys use only the leading bits, which every code has regardless of vector dimension.
KEY_BITS = 2 * _MIN_BITS


class Codebook:
    """Two random rotations for a given dimension. Short vectors are padded to improve precision."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(_MIN_BITS, -(-dimension // 64) * 64)
        gaussian = np.random.default_rng([seed, dimension]).normal(
            size=(2, self.bits, dimension)
        )
        self.rotations = np.linalg.qr(gaussian).Q.astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes, interleaved and bit-packed, and correction factors."""
        rotated = (self.rotations @ unit_vectors.T).T
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(self.bits)
        return (
            np.packbits((rotated > 0).reshape(len(unit_vectors), -1), axis=1),
            factors,
        )

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return two unbiased estimates of each unit vector, with shape (2, vectors, dimension)."""
        bits = (
            np.unpackbits(codes, axis=1)
            .reshape(len(codes), self.bits, 2)
            .transpose(2, 0, 1)
        )
        vertices = (np.ascontiguousarray(bits, np.float32) * 2 - 1) / np.float32(
            self.bits**0.5
        )
        return vertices @ self.rotations / factors.T[:, :, None].astype(np.float32)

    def estimates(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return the symmetric matrix of estimated cosine similarities."""
        first, second = self.decode(codes, factors)
        dot_products = first @ second.T
        return (dot_products + dot_products.T) / 2

    def deviations(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Bound each estimate's standard deviation, assuming a true similarity of ``cosine``."""
        error_variance = (1 / factors.min(axis=1) ** 2 - 1).astype(np.float32) / (
            self.bits - 1
        )
        first_order_term = (error_variance[:, None] + error_variance) * (1 - cosine**2)
        second_order_term = (
            error_variance[:, None] * error_variance * (self.dimension - 1)
        )
        return np.sqrt(first_order_term + second_order_term)


def table_masks(
    key_size: int, cosine: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Sample ``key_size`` code bits for each LSH table and return them as rows of 64-bit masks.

    Uses enough tables that two vectors with similarity ``cosine`` share no key with probability
    at most ``miss_rate``. Each of their bits differs with probability angle / pi.
    """
    p_flip = acos(cosine) / pi
    distances = range(KEY_BITS + 1)
    p_distance = np.array(
        [
            comb(KEY_BITS, n) * p_flip**n * (1 - p_flip) ** (KEY_BITS - n)
            for n in distances
        ]
    )
    p_miss = np.array(
        [1 - comb(KEY_BITS - n, key_size) / comb(KEY_BITS, key_size) for n in distances]
    )
    n_tables = 1
    while p_distance @ p_miss**n_tables > miss_rate:
        n_tables += 1
    bit_ranks = np.random.default_rng(seed).permuted(
        np.tile(range(KEY_BITS), (n_tables, 1)), axis=1
    )
    return np.packbits(bit_ranks < key_size, axis=1).view(np.uint64)


def extract_key_bits(codes: np.ndarray) -> np.ndarray:
    """Return the leading bits of each code, which ``table_masks`` applies to."""
    return np.ascontiguousarray(codes[:, : KEY_BITS // 8]).view(np.uint64)
