"""Byte-level BPE by replaying the merges over all distinct words at once.

Encoding word by word repeats the same merges for every word. Here the words
of a whole batch of documents are laid out once, with an inverted index from
each mergeable pair to the positions where it stands. Merges are then applied
in rank order to all their positions together, and only the two pairs that touch
a merged position are looked up anew. Every task replays its own documents, so
nothing is shuffled and no document's size or frequency matters to another task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rookery.llm.chunks import SPACE, Chunks, after_wide_space, chunked, flat_utf8, match_edges, numbered, span_hashes, text_batches

#: How the rank files' vocabularies split texts into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, blank, rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class MergeTable:
    """Which neighbouring tokens merge, and with which rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        found = [
            (left, right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        left, right, rank = np.array(sorted(found), np.int64).reshape(-1, 3).T
        self.keys, self.merged = left << 32 | right, rank.astype(np.int32)
        #: Tokens that can start a merge of lower rank than their own.
        self.early = np.zeros(size, bool)
        self.early[left[rank < left]] = True
        self.early[right[rank < right]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)


def _leftmost(at: np.ndarray, following: np.ndarray, word: np.ndarray | None) -> np.ndarray:
    """Which of the sorted occurrences merge now: the first of each word if
    ``word`` is given, else all that don't share a token with one before."""
    keep = np.ones(len(at), bool)
    if word is not None:
        keep[1:] = word[1:] != word[:-1]
        return keep
    joined = following[at[:-1]] == at[1:]
    if joined.any():
        place = np.arange(len(at))
        begin = np.maximum.accumulate(np.where(np.concatenate([[True], ~joined]), place, 0))
        keep = (place - begin) % 2 == 0
    return keep


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, and each word's bounds in them (n + 1 entries).

    The result is that of merging, in each word, the leftmost pair of lowest
    rank until none is left; a word that is itself a token stays whole."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    n, starts = len(data), np.concatenate([[0], np.cumsum(size)])
    symbol = np.append(table.single[data], np.int32(-1))
    following, preceding = np.arange(1, n + 2), np.arange(-1, n)
    alive = np.ones(n, bool)
    filled = size > 0
    following[starts[1:][filled] - 1] = n  # n stands for no neighbour
    preceding[starts[:-1][filled]] = n
    rank = np.full(n + 1, _NONE, np.int32)

    whole = [(i, r) for i, r in enumerate(map(table.ranks.get, words)) if r is not None]
    if whole:
        place, token = np.array(whole, np.int64).T
        skip = np.zeros(len(words), bool)
        skip[place] = True
        alive[np.repeat(skip, size)] = False
        alive[starts[place]] = True
        symbol[starts[place]] = token
        open_at = np.flatnonzero(np.repeat(~skip, size) & (following[:n] < n))
    else:
        open_at = np.flatnonzero(following[:n] < n)

    waiting: dict[int, list[np.ndarray]] = {}

    def enqueue(at: np.ndarray, ranks: np.ndarray) -> list[int]:
        """Index positions by the rank of their pair; returns ranks new to the index."""
        found = ranks != _NONE
        at, ranks = at[found], ranks[found]
        if not len(at):
            return []
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        fresh = []
        for r, a, b in zip(ranks[bounds[:-1]].tolist(), bounds[:-1], bounds[1:]):
            if r in waiting:
                waiting[r].append(at[a:b])
            else:
                waiting[r] = [at[a:b]]
                fresh.append(r)
        return fresh

    rank[open_at] = table.rank(symbol[open_at], symbol[open_at + 1])
    heap = enqueue(open_at, rank[open_at])
    heapify(heap)
    while heap:
        r = heappop(heap)
        lists = waiting.pop(r)
        at = np.concatenate(lists) if len(lists) > 1 else lists[0]
        at = at[rank[at] == r]
        if len(at) > 1:
            at = np.sort(at)
            at = at[np.append(True, at[1:] != at[:-1])]
            early = table.early[r]
            keep = _leftmost(at, following, np.searchsorted(starts, at, "right") if early else None)
            if early and not keep.all():
                waiting[r] = [at[~keep]]
                heappush(heap, r)
            at = at[keep]
        if not len(at):
            continue
        gone = following[at]
        after = following[gone]
        symbol[at], following[at], preceding[after] = r, after, at
        rank[gone], alive[gone] = _NONE, False
        before = preceding[at]
        touched = np.concatenate([at, before[before < n]])
        rank[touched] = table.rank(symbol[touched], symbol[following[touched]])
        for fresh in enqueue(touched, rank[touched]):
            heappush(heap, fresh)
    kept = np.concatenate([[0], np.cumsum(alive)])
    return symbol[:n][alive], kept[starts]


@lru_cache(maxsize=2)
def _table(path: str) -> MergeTable:
    return MergeTable(read_ranks(path))


def split_chunks(chunks: list[bytes], pattern: str) -> tuple[list[bytes], Chunks]:
    """The distinct pattern matches in the chunks, and the chunks as sequences of them.

    A chunk that begins with white space and ends without can be searched
    together with others like it: the pattern never matches across their borders."""
    find = regex.compile(pattern).findall
    data, bounds = np.frombuffer(b"".join(chunks), np.uint8), np.concatenate([[0], np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))])
    first, last = data[bounds[:-1]], data[bounds[1:] - 1]
    together = SPACE[first] & ~SPACE[last] & ~after_wide_space(data, bounds[1:])
    order = np.concatenate([np.flatnonzero(together), np.flatnonzero(~together)])
    data = b"".join([chunks[i] for i in order.tolist()])
    joined = int(np.diff(bounds)[together].sum())
    matches = find(data[:joined].decode("utf-8"))
    for i in order[int(together.sum()) :].tolist():
        matches += find(chunks[i].decode("utf-8"))
    flat = np.frombuffer(data, np.uint8)
    edges = match_edges(data, matches)
    index, seen = numbered(span_hashes(flat, edges[:-1], edges[1:]))
    ends = np.searchsorted(edges[:-1], np.concatenate([[0], np.cumsum(np.diff(bounds)[order])]))
    words = [data[a:b] for a, b in zip(edges[seen].tolist(), edges[seen + 1].tolist())]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    values, rows = Chunks([], back, np.arange(len(back) + 1)).expand(index, ends)
    return words, Chunks([], values, rows)


def encode_chunks(chunks: Chunks, table: MergeTable, pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and bounds of every distinct chunk, each match of the pattern apart."""
    if not chunks.distinct:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    words, parts = split_chunks(chunks.distinct, pattern)
    return parts.expand(*replay_merges(words, table))


def encode_texts(texts: pa.Array, table: MergeTable, pattern: str = SPLIT_PATTERN) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a column of texts, and each row's bounds in them."""
    data, offsets = flat_utf8(texts)
    chunks = chunked(data, offsets, with_space=True)
    return chunks.expand(*encode_chunks(chunks, table, pattern))


def encode(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Every document's token ids: (id, ids array<int>). Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(ranks_path)
        for batch in text_batches(batches, 1):
            ids, bounds = encode_texts(batch.column(1), table, pattern)
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], [id_col, "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(ids: np.ndarray, table: MergeTable) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(table.tokens.__getitem__, ids.tolist()))


def encoding_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids (decimal, joined by
    commas) and SHA-256 of the bytes decoded from them.

    Digests are taken where the texts are encoded, so the ids, several times
    larger than the digests, never leave the task. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(ranks_path)
        names = [str(i) for i in range(len(table.tokens))]
        for batch in text_batches(batches, 1):
            ids, bounds = encode_texts(batch.column(1), table)
            spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            listed = [hashlib.sha256(",".join(map(names.__getitem__, ids[a:b].tolist())).encode()).hexdigest() for a, b in spans]
            decoded = [hashlib.sha256(decode(ids[a:b], table)).hexdigest() for a, b in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
