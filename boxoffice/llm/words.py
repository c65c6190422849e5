"""Words, word hashes and shingle hashes of UTF-8 texts.

A word is a run of bytes other than space and the five ASCII controls from tab to carriage
return, which is what ``bytes.split`` without arguments cuts at.
"""

from __future__ import annotations

import numpy as np
import xxhash

# An odd multiplier: it makes the hash of a run of words depend on their order.
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Hashes whose bits are laid out at once.
_CHUNK = 1 << 14


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, from the words' hashes."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += hashes[i:n + i]
    out ^= out >> np.uint64(29)
    out *= _STEP
    return out ^ (out >> np.uint64(32))


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set where over half of ``hashes`` have them set."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        counts += _bits(hashes[start:start + _CHUNK]).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def window_bits(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``majority_bits`` of the ``size`` hashes from each of the ascending ``starts``."""
    out = [np.empty(0, np.uint64)]
    while len(starts):
        # Windows that start close together share one running count of their bits.
        near, starts = np.split(starts, [np.searchsorted(starts, starts[0] + _CHUNK)])
        low = near[0]
        counts = np.zeros((near[-1] - low + size + 1, 64), np.int32)
        np.cumsum(_bits(hashes[low:near[-1] + size]), axis=0, out=counts[1:])
        bits = np.packbits(2 * (counts[near - low + size] - counts[near - low]) > size, axis=1)
        out.append(bits.view(">u8").ravel().astype(np.uint64))
    return np.concatenate(out)
