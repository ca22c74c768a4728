"""Vectorised views of whole text columns: bytes, words and repeated chunks.

Text is handled as one flat UTF-8 byte array with the rows' offsets, so that
hashing words or finding repeated chunks costs a few numpy passes per Arrow
batch and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Longer spans are hashed one by one.
_LONG = 4096

#: ASCII white space, the separators of words: blank and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases the ASCII capitals of UTF-8 bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def flat_utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 row offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span data[start:end], eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    length = end - start
    out = mix(length.astype(np.uint64))
    at, left, todo = start, length, slice(None)
    if (far := length > _LONG).any():
        for i in np.flatnonzero(far):
            out[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
        left = np.where(far, 0, length)
    while len(at):
        part = eight[at] & _MASKS[np.clip(left, 0, 8)]
        out[todo] = np.where(left > 0, mix(out[todo] ^ part), out[todo])
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal values alike, in order of first appearance: the number of
    each entry, and where each number appears first."""
    index = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    first = np.zeros(int(index.max(initial=-1)) + 1, np.int64)
    first[index[::-1]] = np.arange(len(index))[::-1]
    return index, first


def word_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (run without the bytes marked in ``between``), and for
    each row the index of its first word (n + 1 entries). Rows never share a word.
    Words also begin at the bytes marked in ``cuts``."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    if cuts is not None:
        begins[:-1] |= cuts & inside[:-1]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    return start, np.flatnonzero(ends), np.searchsorted(start, offsets)


def after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white space character outside ASCII ends right before each position."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    two = (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
    general = (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | (a == 0xA8) | (a == 0xA9) | (a == 0xAF))
    other = ((c == 0xE1) & (b == 0x9A) & (a == 0x80)) | ((c == 0xE2) & (b == 0x81) & (a == 0x9F)) | ((c == 0xE3) & (b == 0x80) & (a == 0x80))
    return two | general | other


def match_edges(data: bytes, matches: list[str]) -> np.ndarray:
    """Where consecutive matches that cover all of ``data`` begin and end in bytes."""
    letters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
    return letters[np.concatenate([[0], np.cumsum(np.fromiter(map(len, matches), np.int64, len(matches)))])]


@dataclass(frozen=True)
class Chunks:
    """Texts as sequences of repeated chunks."""

    distinct: list[bytes]
    index: np.ndarray  # for every chunk in order, its place in distinct
    rows: np.ndarray  # for every row, its first chunk; n + 1 entries

    def expand(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each chunk by its values (values[bounds[i]:bounds[i + 1]]
        belong to distinct chunk i); returns the values and the rows' bounds."""
        length = np.diff(bounds)[self.index]
        after = np.concatenate([[0], np.cumsum(length)])
        step = np.arange(after[-1]) - np.repeat(after[:-1] - bounds[:-1][self.index], length)
        return values[step], after[self.rows]


def chunked(data: np.ndarray, offsets: np.ndarray, with_space: bool) -> Chunks:
    """Cut texts at white space and number the distinct chunks.

    With ``with_space`` a chunk is a run of white space with the word that
    follows, and the chunks of a row join to the row's text. Without, it is the word."""
    if with_space:
        blank = SPACE[data]
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        at = np.flatnonzero(cut)
        cut[at[after_wide_space(data, at)]] = False
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data)) if len(start) else start
        rows = np.searchsorted(start, offsets)
    else:
        start, end, rows = word_spans(data, offsets)
    index, first = numbered(span_hashes(data, start, end))
    raw = data.tobytes()
    return Chunks([raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())], index, rows)


def text_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = 8 << 20, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Join small batches and cut large ones to about ``most`` text bytes each,
    so that work per batch is worthwhile and memory stays bounded. A longer
    text is a batch of its own. Each row counts ``row_bytes`` more, for work
    that takes memory by row."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        size = np.diff(flat_utf8(batch.column(column))[1]) + row_bytes
        begin = 0
        for i, n in enumerate(size.tolist()):
            if total and total + n > most:
                held.append(batch.slice(begin, i - begin))
                yield _joined(held)
                held, total, begin = [], 0, i
            total += n
        held.append(batch.slice(begin))
    if held and (joined := _joined(held)).num_rows:
        yield joined


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    return pa.RecordBatch.from_arrays([c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns], table.column_names)
