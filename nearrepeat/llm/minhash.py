"""MinHash signatures of sets of 64-bit codes, their bands and b-bit form."""

from __future__ import annotations

import numpy as np

from nearrepeat.llm.textarrays import mixed

BITS = 4


def distinct_sets(rows: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct codes, row after row, ascending, and the rows' bounds."""
    order = np.lexsort((codes, rows))
    rows, codes = rows[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return codes[new], np.searchsorted(rows[new], np.arange(n + 1))


def functions(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and odd factors of hash functions x -> (x ^ key) * factor on 32 bits, the same in every run."""
    rng = np.random.default_rng(20240229)
    keys = rng.integers(0, 1 << 32, hashes, dtype=np.uint32)
    return keys, rng.integers(0, 1 << 31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minima(codes: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of each hash function over each non-empty set: (rows, hashes) of 32 bits."""
    small = (codes >> np.uint64(32)).astype(np.uint32)
    keys, factors = functions(hashes)
    out = np.full((len(bounds) - 1, hashes), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i in range(hashes):
            out[full, i] = np.minimum.reduceat((small ^ keys[i]) * factors[i], bounds[full])
    return out


def band_keys(values: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of minima; the band's number is part of the key."""
    parts = values.reshape(len(values), -1, rows_per_band).astype(np.uint64)
    key = np.arange(parts.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for i in range(rows_per_band):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)


def low_bits(values: np.ndarray) -> np.ndarray:
    """The lowest BITS bits of each minimum, packed into 64-bit words."""
    per_word = 64 // BITS
    parts = (values & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(values), -1, per_word)
    return np.bitwise_or.reduce(parts << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity by counting equal groups of bits, corrected for those equal by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1)
    chance = 1 / (1 << BITS)
    return (1 - unequal / (others.shape[-1] * 64 // BITS) - chance) / (1 - chance)
