"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case. Null has none."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows_hashed(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words (at most 8) in ``words`` (their hashes)."""
    n = len(words) - size + 1
    mixed = np.full(max(n, 0), np.uint64(size), np.uint64)
    for i in range(size if n > 0 else 0):
        mixed += words[i:n + i] * _ODD[i]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text. A text of fewer words is one shingle; one without words has none."""
    found = []
    for text in texts:
        words = word_hashes(words_of(text))
        found.append(np.unique(windows_hashed(words, min(size, len(words)))) if len(words) else words)
    return found
