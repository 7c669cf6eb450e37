"""Words of a text and their 64-bit hashes, for code that runs inside tasks.

A word is a run of characters other than space and the control characters 9 to
13. On bytes, Python's ``split()`` cuts at exactly these and ``lower()`` changes
A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The texts of a string column; a null text is empty."""
    return [t or "" for t in column.to_pylist()]


def hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def windows(codes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for every window start, of the codes at the given offsets from it."""
    n = len(codes) - max(offsets)
    if n <= 0:
        return codes[:0]
    out = np.zeros(n, np.uint64)
    for offset in offsets:
        out = mixed(out + codes[offset:offset + n])
    return out
