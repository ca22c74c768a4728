"""Token ids of whole texts with a word-end BPE vocabulary of the tokenizers library.

A text's ids are those of its words in turn, and words repeat. Each distinct word
of a batch goes through the vocabulary's merges once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rookery.llm.chunks import Chunks, chunked, flat_utf8, match_edges, numbered, span_hashes

#: Words remembered between batches at most.
_REMEMBERED = 100_000
# Letters of Latin-1: no Unicode normalisation or special lower case applies to them.
_LATIN = "a-zß-öø-ÿ"
# The vocabulary's own split rule for such words; line breaks mark where chunks end.
_SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|\n|[^\\s{_LATIN}0-9]+")


def _is_plain(chunks: list[bytes]) -> np.ndarray:
    """Which chunks hold printable ASCII and Latin-1 letters only, and nothing
    that could begin a special token."""
    data = np.frombuffer(b"".join(chunks) + b"  ", np.uint8)
    here, after = data[:-2], data[1:-1]
    before = np.append(np.uint8(0), here[:-1]) if len(here) else here
    odd = (here < 0x21) | (here == 0x7F) | (here > 0xC3) | ((here >= 0xC0) & (here < 0xC3))
    odd |= (here >= 0x80) & (here < 0xC0) & ((before != 0xC3) | (here == 0x97) | (here == 0xB7))
    odd |= (here == ord("<")) & (after == ord("|"))
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))])
    total = np.concatenate([[0], np.cumsum(odd)])
    return total[bounds[1:]] == total[bounds[:-1]]


class WordTokenizer:
    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.full = Tokenizer.from_file(path)
        self.merge = self.full.model.tokenize
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        # The printable stand-in of every byte, found from characters that contain it.
        self.stand_in = {}
        for code in [*range(1, 0x800), 0x800, 0x1000, *range(0x2000, 0xD000, 0x1000), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x40000)]:
            raw = chr(code).encode()
            self.stand_in.update(zip(raw, level.pre_tokenize_str(chr(code))[0][0]))
        self.known: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        """The ids of one word of Latin letters, digits or signs, as 32-bit numbers."""
        found = self.known.get(word)
        if found is None:
            plain = word.decode("ascii") if word.isascii() else word.decode("latin-1").translate(self.stand_in)
            found = self.known[word] = array("I", [t.id for t in self.merge(plain)]).tobytes()
        return found

    def distinct(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every chunk, and their bounds."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        plain = _is_plain(chunks)
        data = b"\n".join([c for c, p in zip(chunks, plain.tolist()) if p]).decode("utf-8").lower()
        matches, data = _SPLIT.findall(data), data.encode("utf-8")
        edges = match_edges(data, matches)
        index, seen = numbered(span_hashes(np.frombuffer(data, np.uint8), edges[:-1], edges[1:]))
        words = [data[a:b] for a, b in zip(edges[seen].tolist(), edges[seen + 1].tolist())]
        ids = [b"" if w == b"\n" else self.word(w) for w in words]
        breaks = np.flatnonzero(index == words.index(b"\n")) + 1 if b"\n" in words else index[:0]
        rest = np.flatnonzero(~plain)
        others = self.full.encode_batch([chunks[i].decode("utf-8") for i in rest.tolist()], add_special_tokens=False)
        ids += [array("I", o.ids).tobytes() for o in others]
        # Plain chunks come first, as runs of words; every other chunk is one item.
        index = np.concatenate([index, len(words) + np.arange(len(rest))])
        ends = np.concatenate([[0], breaks, [len(matches)] * bool(plain.any()), len(matches) + 1 + np.arange(len(rest))]).astype(np.int64)
        place = np.empty(len(chunks), np.int64)
        place[np.concatenate([np.flatnonzero(plain), rest])] = np.arange(len(chunks))
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        parts = Chunks([], index, ends).expand(np.frombuffer(b"".join(ids), np.uint32), bounds)
        return Chunks([], place, np.arange(len(place) + 1)).expand(*parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts without special tokens, and each row's bounds."""
        data, offsets = flat_utf8(texts)
        chunks: Chunks = chunked(data, offsets, with_space=False)
        return chunks.expand(*self.distinct(chunks.distinct))


@lru_cache(maxsize=2)
def word_tokenizer(path: str, special_as_text: bool = False) -> WordTokenizer:
    """One tokenizer per process. With ``special_as_text``, a text that spells a
    special token gets the ids of its letters."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = WordTokenizer(path)
    tokenizer.full.encode_special_tokens = special_as_text
    return tokenizer
