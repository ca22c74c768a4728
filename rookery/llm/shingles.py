"""Word shingle sets of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rookery.llm.chunks import LOWER, flat_utf8, mix, span_hashes, word_spans


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` consecutive words of each text, sorted,
    and each row's bounds in them.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle as a whole; one without words has none."""
    data, offsets = flat_utf8(texts)
    start, end, rows = word_spans(data, offsets)
    word = span_hashes(LOWER[data], start, end)
    count = np.diff(rows)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    with np.errstate(over="ignore"):
        shingle = np.zeros(len(word), np.uint64)
        for k in range(width):
            shingle = mix(shingle + padded[k : k + len(word)]) + np.uint64(k + 1)
    sets = []
    for a, n in zip(rows[:-1].tolist(), count.tolist()):
        if n >= width:
            own = np.sort(shingle[a : a + n - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            sets.append(_short(word[a : a + n]))
        else:
            sets.append(word[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([*sets, word[:0]]), np.concatenate([[0], np.cumsum(sizes)])


def _short(words: np.ndarray) -> np.ndarray:
    """One hash of a whole short text; its length keeps it apart from full shingles."""
    code = np.full(1, len(words), np.uint64)
    with np.errstate(over="ignore"):
        for word in words:
            code = mix(code * np.uint64(31) + word)
    return code


def minhashes(shingles: np.ndarray, bounds: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """``n`` minimum hashes of each set (rows x n, 32 bits); empty sets get zeros."""
    factors = np.random.default_rng(seed).integers(1, 2**63, n, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(bounds) - 1, n), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        with np.errstate(over="ignore"):
            for i, factor in enumerate(factors):
                code = (shingles * factor >> np.uint64(32)).astype(np.uint32)
                out[full, i] = np.minimum.reduceat(code, bounds[full])
    return out
