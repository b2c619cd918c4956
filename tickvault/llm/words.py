"""Words, shingles and their 64-bit hashes, computed in bulk with numpy.

Words are runs of characters other than space and U+0009 to U+000D. Hashes
are the same on every machine and in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is a fair hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words, in order."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * _ODD[i]
    return mix(total)


def text_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in UTF-8; ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of a text's distinct lower-cased word shingles.

    A text shorter than ``width`` words is one shingle; one without words has none.
    """
    hashes = hash_words(text_words(text, lower=True))
    return np.unique(hash_windows(hashes, min(width, max(1, len(hashes)))))
