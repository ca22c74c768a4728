"""Removal of lines that repeat across a corpus, exactly or nearly.

Lines are compared by their words and numbers: lower case, without punctuation. In
scripts without blanks every character is a word. Lines of few words are only
compared as they stand, but for white space around them.
Equal lines are found by hash. Similar lines share many triples of close words, so
every line takes the triples with the smallest hashes as join keys, and lines that
share a key and have similar SimHashes are candidates. Triples with words that are
common in the corpus bring unrelated lines together and are taken last. Only the
candidates are read again, and within the group of each key their edit similarity decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.llm.chunks import flat_utf8, mix, span_hashes, text_batches, word_spans
from rookery.llm.components import components, spanning
from rookery.llm.language import _TEXT
from rookery.llm.phrases import Candidates
from rookery.llm.regions import deal_regions, region_links
from rookery.session import checkpoint_root, work_path

#: Bytes as they are compared: numbers stay, or rows of a table would all be alike.
_LINE = np.where((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39), np.arange(256), _TEXT).astype(np.uint8)
#: Join keys of a line at most.
KEYS = 16
#: Of 128 bits; unrelated lines differ in about 60, lines with a fifth of their words changed in about 30.
MOST_BITS = 44
#: In lines of fewer words, common words count as much as others, and fewer bits may differ.
_SHORT, _SHORT_BITS = 16, 38
#: The share and count that make a word common.
_COMMON_SHARE, _COMMON_COUNT = 1e-4, 100
_SLOT_BITS = 20
#: Parts in which the slots' counts are added up.
_SLOT_PARTS = 512
#: Bytes of line lists that are sent to all tasks at most; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20
#: Bits by which a line's triples of words are sorted, and lines that are sorted at once at most.
_CODE_BITS, _SORTED_LINES = 40, 1 << 23
#: Keys that one task compares, about.
_PACK_ROWS = 400_000
#: Keys among which one task finds the repeated ones, about.
_COUNTED_KEYS = 4_000_000
#: Lines times words up to which all lines' common words are counted by one matrix product.
_MATRIX_CELLS = 1 << 22
#: Lines with one key from which they are compared in blocks, by several tasks.
CROWDED_KEY = 4096


def _split_characters(plain: np.ndarray) -> np.ndarray:
    """Where characters of scripts without blanks, and what follows them, begin.
    Their punctuation in ``plain`` becomes blank."""
    cuts = np.zeros(len(plain) + 4, bool)
    lead = np.flatnonzero(plain >= 0xE0)
    lead = lead[lead < len(plain) - 2]
    a, b, c = plain[lead], plain[lead + 1], plain[lead + 2]
    marks = lead[(a == 0xE3) & (b == 0x80) | (a == 0xEF) & (b == 0xBC) & ((c <= 0x8F) | (c >= 0x9A) & (c <= 0xA0))]
    thai_lao, burmese_khmer = (a == 0xE0) & (b >= 0xB8) & (b <= 0xBB), (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F))
    chinese_japanese = (a == 0xE3) & (b >= 0x81) | (a >= 0xE4) & (a <= 0xE9) | (a == 0xEF) & (b >= 0xA4) & (b <= 0xAB) | (a == 0xF0) & (b >= 0xA0)
    alone = thai_lao | burmese_khmer | chinese_japanese
    cuts[lead[alone]] = True
    cuts[lead[alone] + np.where(a[alone] == 0xF0, 4, 3)] = True
    for k in range(3):
        plain[marks + k] = 0x20
    return cuts[: len(plain)]


def _line_begins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every line begins, and its row."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    # Every row begins a line, also an empty one; breaks begin the others.
    begins = np.concatenate([offsets[:-1], breaks])
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, "right") - 1])
    order = np.lexsort((np.arange(len(begins)) >= len(offsets) - 1, begins, row))
    return begins[order], row[order]


def _lines_at(texts: pa.Array, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Array:
    """The lines for which ``wanted`` (of their rows and numbers there) is true, as texts."""
    data, offsets = flat_utf8(texts)
    begins, row = _line_begins(data, offsets)
    held = np.flatnonzero(wanted(row, np.arange(len(row)) - np.searchsorted(row, row)))
    size = np.append(begins[1:], len(data))[held] - begins[held]
    bounds = np.append(0, np.cumsum(size))
    at = np.arange(bounds[-1]) + np.repeat(begins[held] - bounds[:-1], size)
    # The line feeds at their ends would begin further lines.
    found = data[at]
    found[found == 0x0A] = 0x20
    return pa.Array.from_buffers(pa.large_binary(), len(held), [None, pa.py_buffer(bounds), pa.py_buffer(found)])


def plain_hashes(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """Hashes of the ``wanted`` lines as they stand, without white space around them; 0 for blank lines."""
    data, offsets = flat_utf8(texts)
    start, end, _ = word_spans(data, offsets)
    first = np.append(np.searchsorted(start, _line_begins(data, offsets)[0]), len(start))
    out = np.zeros(len(wanted), np.uint64)
    full = first[wanted] < first[wanted + 1]
    out[full] = span_hashes(data, start[first[wanted[full]]], end[first[wanted[full] + 1] - 1])
    return out


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its hash; per line its row, its number there and its first word (one
    entry more). Lines end at line feeds; a row's last line may be empty."""
    data, offsets = flat_utf8(texts)
    plain = _LINE[data]
    start, end, _ = word_spans(plain, offsets, _split_characters(plain))
    begins, row = _line_begins(data, offsets)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    return span_hashes(plain, start, end), row, number, np.append(np.searchsorted(start, begins), len(start))


def _slots(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def line_hashes(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every line a hash that depends on all words in order."""
    size = np.diff(first)
    with np.errstate(over="ignore"):
        place = (np.arange(len(word)) - np.repeat(first[:-1], size)).astype(np.uint64)
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(word + place * np.uint64(0x9E3779B97F4A7C15)))])
        return mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64))


def similar_codes(word: np.ndarray, first: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """For every line the two halves of its SimHash, in which ``rare`` words of longer
    lines count four times."""
    size = np.diff(first)
    line = np.repeat(np.arange(len(size)), size)
    # Each word counts once per line: else frequent words alone would make
    # all long lines of a language similar.
    told = word ^ mix(line.astype(np.uint64))
    order = np.argsort(told)
    single = np.ones(len(word), bool)
    single[order[1:][told[order[1:]] == told[order[:-1]]]] = False
    once = np.flatnonzero(single)
    weight = 1 + 3 * (rare & (size >= _SHORT)[line])[once].astype(np.uint64)
    similar = np.zeros((len(size), 2), np.uint64)
    full = np.flatnonzero(size)
    if len(full):
        begin = np.searchsorted(once, first[:-1][full])
        total = np.add.reduceat(weight, begin)
        # Eight bits are counted at once, in the bytes of one integer. These hold the weights
        # of 63 words, so longer lines are counted in parts.
        parts = -(-np.diff(np.append(begin, len(once))) // 63)
        part = np.append(0, np.cumsum(parts))
        cuts = np.repeat(begin - 63 * part[:-1], parts) + 63 * np.arange(part[-1])
        lanes = np.uint64(0x0101010101010101)
        for half, code in enumerate((word[once], mix(word[once]))):
            ones = np.empty((len(cuts), 8), np.uint64)
            for bit in range(8):
                ones[:, bit] = np.add.reduceat((code >> np.uint64(bit) & lanes) * weight, cuts)
            ones = ones.view(np.uint8)
            total_ones, more = ones[part[:-1]].astype(np.uint32), np.flatnonzero(parts > 1)
            for nth in range(1, int(parts.max())):
                more = more[parts[more] > nth]
                total_ones[more] += ones[part[more] + nth]
            ones = total_ones.reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
            similar[full, half] = np.packbits(ones > (total >> np.uint64(1))[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return similar


def line_keys(word: np.ndarray, first: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every line's join keys, and its first key (one entry more).

    Keys are the smallest hashes of triples of words at most four words apart.
    Triples with a common word have large hashes, and only lines with few ``rare``
    words take them."""
    size = np.diff(first)
    if len(size) > _SORTED_LINES:
        parts = [line_keys(word[cut[0] : cut[-1]], cut - cut[0], rare[cut[0] : cut[-1]]) for cut in (first[k : k + _SORTED_LINES + 1] for k in range(0, len(size), _SORTED_LINES))]
        return np.concatenate([keys for keys, _ in parts]), np.append(0, np.cumsum(np.concatenate([np.diff(begin) for _, begin in parts])))
    line = np.repeat(np.arange(len(size)), size)
    few = (np.bincount(line[rare], minlength=len(size)) < KEYS)[line]
    owner = line.astype(np.uint64) << np.uint64(_CODE_BITS)
    found = [np.zeros(0, np.uint64)]
    with np.errstate(over="ignore"):
        outer, inner = word * np.uint64(5), word * np.uint64(3)
        for far in (2, 3, 4):
            ends, within = rare[far:] & rare[:-far], line[far:] == line[:-far]
            for near in range(1, far):
                middle = slice(near, near + max(0, len(word) - far))
                told = ends & rare[middle]
                # Sums of hashes are hashes; the highest bit is kept for triples with a common word.
                code = (outer[:-far] + inner[middle] + word[far:]) >> np.uint64(65 - _CODE_BITS)
                code |= (~told).astype(np.uint64) << np.uint64(_CODE_BITS - 1)
                found.append((owner[far:] | code)[within & (told | few[far:])])
    code = np.sort(np.concatenate(found))
    code = code[np.append(True, code[1:] != code[:-1])[: len(code)]]
    begin = np.searchsorted(code, np.arange(len(size) + 1, dtype=np.uint64) << np.uint64(_CODE_BITS))
    taken = np.arange(len(code)) - np.repeat(begin[:-1], np.diff(begin)) < KEYS
    return code[taken].astype(np.uint32).view(np.int32), np.append(0, np.cumsum(np.minimum(np.diff(begin), KEYS)))


def common_words(texts: DataFrame) -> np.ndarray:
    """Which hash slots hold words that are common in all ``texts`` (id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in text_batches(batches, 0, 1 << 20):
            np.add.at(seen, _slots(line_words(batch.column(0))[0]), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLOT_PARTS)), pa.array([part.tobytes() for part in np.split(seen, _SLOT_PARTS)], pa.binary())], ["part", "seen"])

    def added(table: pa.Table) -> pa.Table:
        seen = sum(np.frombuffer(part.as_buffer(), np.int64) for part in table["seen"])
        at = np.flatnonzero(seen)
        return pa.table({"slot": at + table["part"][0].as_py() * len(seen), "n": seen[at]})

    # A row for each slot of each task would cost more than counting the words.
    counted = texts.select("text").mapInArrow(count, "part long, seen binary").groupBy("part").applyInArrow(added, "slot long, n long").checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = np.zeros(1 << _SLOT_BITS, bool)
    common[[r.slot for r in counted.where(F.col("n") >= max(_COMMON_COUNT, _COMMON_SHARE * total)).collect()]] = True
    return common


def word_edits(a: list[int], b: list[int]) -> int:
    """Levenshtein distance of two word sequences; one bit of an integer per word of ``a``."""
    # Equal words at both ends cost nothing, and similar lines have many.
    begin = next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
    a, b = a[begin:], b[begin:]
    end = next(compress(count(), map(ne, reversed(a), reversed(b))), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return max(len(a), len(b))
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    mask, top = (1 << len(a)) - 1, 1 << len(a) - 1
    plus, minus, score = mask, 0, len(a)
    for word in b:
        match = where.get(word, 0)
        carry = match | minus
        match |= (match & plus) + plus ^ plus
        up, down = minus | ~(match | plus) & mask, plus & match
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & mask, down << 1 & mask
        plus, minus = down | ~(carry | up) & mask, up & carry
    return score


def most_edits(a: np.ndarray, b: np.ndarray) -> int:
    """The edits that turn one word sequence into the other by changing words in place and
    putting in one run of words. Others may need fewer."""
    a, b = sorted((a, b), key=len)
    more = len(b) - len(a)
    before, after = (np.append(0, np.cumsum(a != b[at : at + len(a)])) for at in (0, more))
    return more + int((before - after).min() + after[-1])


def _alike(code: np.ndarray, more: np.ndarray, size: np.ndarray, a, b, percent: int) -> np.ndarray:
    """Whether the lines at ``a`` and ``b`` can be similar, by their SimHashes and sizes."""
    code, more = code.view(np.uint64), more.view(np.uint64)
    bits = np.bitwise_count(code[a] ^ code[b]).astype(np.int64) + np.bitwise_count(more[a] ^ more[b])
    low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    return (bits <= np.where(high < _SHORT, _SHORT_BITS, MOST_BITS)) & (100 * low >= percent * high)


def _similar_groups(table: pa.Table, percent: int) -> pa.Table:
    """Groups of lines that share a key and are connected by similar SimHashes, as
    (component, code). Groups are named by their smallest hash: those that different keys
    find among nearly the same lines mostly share it and become one, so that their lines
    are compared once and not for every key.
    The lines of a crowded key are one group as they are; it is compared in blocks."""
    key, code, more, size = (table[c].to_numpy() for c in ("key", "code", "more", "size"))
    order = np.lexsort((code, key))
    key, code, more, size = key[order], code[order], more[order], size[order].astype(np.int64)
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    rows = np.diff(np.append(begin, len(key)))
    crowded = np.repeat(rows > CROWDED_KEY, rows)
    a = b = np.arange(0)
    left, step = np.flatnonzero(~crowded), 1
    while len(left := left[left + step < len(key)]) and len(left := left[key[left + step] == key[left]]):
        near = left[_alike(code, more, size, left, left + step, percent)]
        a, b = np.append(a, near), np.append(b, near + step)
        if len(a) > 2 * len(key):
            a, b = spanning(a, b)
        step += 1
        if step >= 8 and step & (step - 1) == 0:
            # Keys whose lines are all connected by now need no more comparisons.
            a, b = spanning(a, b)
            reached = np.arange(len(key))
            reached[b] = a
            whole = np.minimum.reduceat(reached, begin) == np.maximum.reduceat(reached, begin)
            left = left[~np.repeat(whole, rows)[left]]
    group = np.where(crowded, np.repeat(begin, rows), np.arange(len(key)))
    low, member = spanning(a, b)
    group[member] = low
    # A SimHash counts once per group, and a group of one has nothing to compare.
    order = np.lexsort((code, group))
    group, code = group[order], code[order]
    fresh = np.append(True, (group[1:] != group[:-1]) | (code[1:] != code[:-1]))
    group, code = group[fresh], code[fresh]
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    rows = np.diff(np.append(begin, len(group)))
    name = np.repeat(np.minimum.reduceat(mix(code.view(np.uint64)), begin), rows).view(np.int64)
    several = np.repeat(rows > 1, rows)
    return pa.table({"component": name[several], "code": code[several]})


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's values, values[bounds[i]:bounds[i + 1]], as bytes. Spark copies these
    as they are, but lists item by item."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of rows of bytes, and the rows' bounds."""
    data, offsets = flat_utf8(column)
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _places(ids: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash of each line's document and number."""
    with np.errstate(over="ignore"):
        return mix(mix(ids.astype(np.int64).view(np.uint64)) + line.astype(np.uint64))


def _place_set(first: DataFrame) -> Candidates:
    """The places of lines (id, line), as a set of bounded size that may hold a few more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column(0).to_numpy(), batch.column(1).to_numpy()).view(np.int64))], ["code"])

    return Candidates.sized(first.count() // 4).with_codes(first.mapInArrow(run, "code long"))


def _repeated_keys(batches: Iterator[pa.RecordBatch], packs: int) -> Iterator[pa.RecordBatch]:
    """The keys of each batch by pack, as the bytes of one array. What a key repeats
    beyond two times tells nothing more."""
    for batch in batches:
        keys = np.sort(_unpacked(batch.column(0), np.int32)[0])
        keys = keys[np.append([True, True], (keys[2:] != keys[1:-1]) | (keys[2:] != keys[:-2]))[: len(keys)]]
        pack = (mix(keys.astype(np.uint64)) % np.uint64(packs)).astype(np.int64)
        order = np.argsort(pack, kind="stable")
        parts = np.split(keys[order], np.cumsum(np.bincount(pack, minlength=packs))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(packs)), pa.array([part.tobytes() for part in parts], pa.binary())], ["pack", "keys"])


def shared_keys(first_lines: Callable[[pa.RecordBatch], pa.RecordBatch], lines: DataFrame, rows: int) -> DataFrame:
    """(code) of the keys that several of the first lines have; they are about ``rows``."""
    packs = max(1, rows * KEYS // _COUNTED_KEYS)

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.int32))
        return pa.table({"code": np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeated_keys((first_lines(batch).select(["keys"]) for batch in batches), packs)

    return lines.select("id", "line", "keys").mapInArrow(run, "pack long, keys binary").groupBy("pack").applyInArrow(repeated, "code long")


def similar_hashes(lines: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """(component, code): groups of SimHashes (columns code and more) of distinct lines
    that may be similar. A SimHash is in no more groups than its lines have keys.

    Of ``lines`` only the ``first`` of their kind (id, line) count. Keys are most of a
    line's bytes, so they stay where they are, and a first line is told by its place.
    The few others that pass for first change no group."""
    places, rows = lines.sparkSession.sparkContext.broadcast(_place_set(first)), first.count()

    # Part of the steps that need it: as a step of its own it would take one more Python
    # process on every core, and these keep their memory.
    def first_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(places.value.holds(_places(batch.column(0).to_numpy(), batch.column(1).to_numpy()))))

    # Most keys belong to one line only. They are counted alone, and only the others
    # take the rest of their line along.
    shared = shared_keys(first_lines, lines, rows).checkpoint()
    repeated = lines.sparkSession.sparkContext.broadcast(Candidates.sized(shared.count() // 4).with_codes(shared))

    def with_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(first_lines, batches):
            keys, bounds = _unpacked(batch.column(5), np.int32)
            held = repeated.value.holds(keys.astype(np.int64).view(np.uint64))
            line = pa.array(np.repeat(np.arange(len(batch)), np.diff(bounds))[held])
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(line) for i in range(2, 5)), pa.array(keys[held])], ["code", "more", "size", "key"])

    packs = max(1, rows * KEYS // _PACK_ROWS)
    keyed = lines.select("id", "line", "code", "more", "size", "keys").mapInArrow(with_shared_keys, "code long, more long, size int, key int")
    packed = keyed.groupBy(F.pmod(F.xxhash64("key"), F.lit(packs)).alias("pack"))
    return packed.applyInArrow(lambda table: _similar_groups(table, percent), "component long, code long").distinct()


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the edit similarity of two word sequences is at least ``percent`` / 100."""
    longest = max(len(a), len(b))
    most = longest * (100 - percent) // 100
    if most_edits(a, b) <= most:
        return True
    a, b = a.tolist(), b.tolist()
    # Every word that isn't common costs the longer line an edit.
    return (Counter(a) & Counter(b)).total() >= longest - most and word_edits(a, b) <= most


def similar_lines(table: pa.Table, percent: int) -> np.ndarray:
    """For each line (column words, their hashes as bytes), the first line that it is connected to by word edit
    similarities of at least ``percent`` / 100."""
    word, bounds = _unpacked(table["words"], np.int64)
    size, lines = np.diff(bounds), np.split(word, bounds[1:-1])
    if len(lines) == 2:
        return np.array([0, 0 if _linked(*lines, percent) else 1])
    line, bounds = np.repeat(np.arange(len(size)), size), bounds.tolist()
    # The n-th occurrence of a word in its line meets only the n-th ones of other lines,
    # so that lines meet as often as they have words in common.
    order = np.lexsort((word, line))
    fresh = np.flatnonzero(np.append(True, (word[order][1:] != word[order][:-1]) | (line[order][1:] != line[order][:-1])))
    nth = np.empty(len(word), np.int64)
    nth[order] = np.arange(len(word)) - np.repeat(fresh, np.diff(np.append(fresh, len(word))))
    order = np.lexsort((nth, word))
    held_by = line[order]
    fresh = np.flatnonzero(np.append(True, (word[order][1:] != word[order][:-1]) | (nth[order][1:] != nth[order][:-1])))
    rows = np.diff(np.append(fresh, len(word)))
    low, high = np.empty((2, len(word)), np.int64)
    low[order], high[order] = np.repeat(fresh, rows), np.repeat(fresh + rows, rows)
    shared = None
    if len(lines) * len(word) <= _MATRIX_CELLS:
        several = np.repeat(rows > 1, rows)
        held = np.zeros((len(lines), int((rows > 1).sum())), np.float32)
        held[held_by[several], np.repeat(np.arange(held.shape[1]), rows[rows > 1])] = 1
        shared = held @ held.T

    root, todo = np.arange(len(lines)), np.ones(len(lines), bool)
    # Walk through each group; a line is only compared with lines not yet reached.
    while todo.any():
        first = int(np.argmax(todo))
        reached, todo[first] = [first], False
        while reached:
            i = reached.pop()
            own = slice(bounds[i], bounds[i + 1])
            common = shared[i] if shared is not None else np.bincount(np.concatenate([held_by[a:b] for a, b in zip(low[own].tolist(), high[own].tolist())]), minlength=len(lines))
            # Every word that isn't common costs the longer line an edit.
            for j in np.flatnonzero(todo & (100 * common >= percent * np.maximum(size, size[i]))).tolist():
                if _linked(lines[i], lines[j], percent):
                    root[j], todo[j] = first, False
                    reached.append(j)
    return root


def _joinable(lists: DataFrame, column: str, item_bytes: int) -> DataFrame:
    """``lists`` as a broadcast if its rows and list items together are small."""
    rows, items = lists.agg(F.count("*"), F.coalesce(F.sum(F.size(column)), F.lit(0))).first()
    return F.broadcast(lists) if rows * 64 + items * item_bytes <= BROADCAST_BYTES else lists


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 3, percent: int = 80) -> DataFrame:
    """(id, line) of every line to remove: all but the first of each group.

    Lines are linked when they are equal, or when their word edit similarity is at
    least ``percent`` / 100; the search for similar lines is made for 80 and more.
    Groups are what links connect; the first line is that of the smallest id, then number.
    Lines of fewer than ``least_words`` words are linked only when they are the same
    but for white space around them. Blank lines belong to no group."""
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spark = documents.sparkSession
    common = spark.sparkContext.broadcast(common_words(texts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 20):
            word, row, number, first = line_words(batch.column(1))
            rare = ~common.value[_slots(word)]
            equal, similar = line_hashes(word, first), similar_codes(word, first, rare)
            keys, begin = line_keys(word, first, rare)
            keys = _packed(keys, begin)
            few = np.flatnonzero(np.diff(first) < least_words)
            equal[few] = plain_hashes(batch.column(1), few)
            full = np.flatnonzero(equal)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(0).to_numpy()[row[full]]), pa.array(number[full], pa.int32()), pa.array(equal[full].view(np.int64)), *(pa.array(half[full].view(np.int64)) for half in similar.T.copy()), pa.array(np.diff(first)[full], pa.int32()), keys.take(pa.array(full))],
                ["id", "line", "equal", "code", "more", "size", "keys"],
            )

    path = work_path(spark, "lines")
    texts.mapInArrow(read, "id long, line int, equal long, code long, more long, size int, keys binary").write.parquet(path)
    lines = spark.read.parquet(path)
    distinct = lines.groupBy("equal", "code", "more", "size").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies")).checkpoint()
    long_lines = distinct.where(F.col("size") >= least_words)
    # Different lines can share one SimHash; then the hash is a group by itself.
    grouped = long_lines.join(similar_hashes(lines.where(F.col("size") >= least_words), long_lines.select("first.*"), percent), "code", "left").select(F.col("equal").alias("id"), F.coalesce("component", "code").alias("component"))
    crowded = grouped.groupBy("component").count().where("count > 1").select("component")
    regions = grouped.join(crowded, "component").select("id", "component").checkpoint()
    candidates = long_lines.join(regions.select(F.col("id").alias("equal")).distinct(), "equal", "left_semi")
    wanted = spark.sparkContext.broadcast(_place_set(candidates.select("first.*")))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 20):
            word, _, _, first = line_words(_lines_at(batch.column(1), lambda row, number: wanted.value.holds(_places(batch.column(0).to_numpy()[row], number))))
            held = np.flatnonzero(np.diff(first) >= least_words)
            size = np.diff(first)[held]
            bounds = np.append(0, np.cumsum(size))
            at = np.arange(bounds[-1]) + np.repeat(first[held] - bounds[:-1], size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line_hashes(word, first)[held].view(np.int64)), _packed(word[at], bounds)], ["id", "words"]
            )

    compared = texts.mapInArrow(words, "id long, words binary")
    links = region_links(deal_regions(compared, regions, 2048, 4096), lambda table: similar_lines(table, percent)).where("a <> b")
    grouped = components(links).withColumnRenamed("id", "equal")
    # Most lines are alone and equal to none: only the others need to learn what is kept.
    named = distinct.join(grouped, "equal").select("component", "first").checkpoint()
    kept = named.groupBy("component").agg(F.min("first").alias("kept"))
    losers = named.join(kept, "component").where("first <> kept").select("first.id", "first.line")
    later = lines.join(distinct.where("copies > 1").select("equal", "first"), "equal").where("struct(id, line) <> first").select("id", "line")
    return later.unionByName(losers)


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_emptied: bool = False, **how) -> DataFrame:
    """The documents without repeated lines, with n_lines and n_removed.

    Other lines stay as they are, in order. Null texts stay null. With
    ``drop_emptied``, documents whose lines all repeat others are left out.
    Columns named n_lines and n_removed are replaced."""
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("n_lines", "n_removed")
    # Names longer than all others together clash with none of them.
    owner, gone = (f"{''.join(documents.columns)}_{name}" for name in ("id", "removed"))
    removed = repeated_lines(documents, id_col, text_col, **how).groupBy(F.col("id").alias(owner)).agg(F.collect_list("line").alias(gone)).checkpoint()
    joined = documents.join(_joinable(removed, gone, 8), F.col(id_col).cast("long") == F.col(owner), "left").drop(owner)
    names = documents.columns
    text_at, removed_at = names.index(text_col), len(names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, drop in zip(batch.column(text_at).to_pylist(), batch.column(removed_at).to_pylist()):
                counts.append(0 if text is None else text.count("\n") + 1)
                if drop:
                    without = set(drop)
                    text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in without])
                texts.append(text)
                gone.append(len(drop or ()))
            columns = [pa.array(texts, pa.string()) if i == text_at else c for i, c in enumerate(batch.columns[:removed_at])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32()), pa.array(gone, pa.int32())], [*names, "n_lines", "n_removed"])

    result = joined.mapInArrow(cut, StructType(list(documents.schema)).add("n_lines", "integer").add("n_removed", "integer"))
    return result.where((F.col("n_removed") == 0) | (F.trim(F.col(text_col), F.lit(" \t\r\n")) != "")) if drop_emptied else result


def texts_without_repeats(documents: DataFrame) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    return drop_repeated_lines(documents.select("doc_id", "text"))
