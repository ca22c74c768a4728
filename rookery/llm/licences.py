"""Find licence notices in whole texts by exact set-similarity search.

Every text is cut into overlapping blocks of words, and a block matches a template if
it holds at least a given share of the template's distinct words. Words are ordered
by how rare they are in the corpus, which leaves little to compare:

* prefix: a block that misses too many of the template's rarest words cannot match
* length: it needs as many template words as the threshold asks for
* position: after the first common word, enough words must be left on both sides

What passes is counted exactly. The templates are few and go to every task, so texts
are never shuffled. Templates marked ``exact`` are phrases: there, the words must also
follow each other, and every place is reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rookery.llm.chunks import LOWER, flat_utf8, span_hashes, text_batches, word_spans

#: Everything in ASCII but digits and letters parts words.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    exact: bool = False
    least_share: float = 1.0

    @cached_property
    def words(self) -> np.ndarray:
        """Hashes of the words, in order."""
        words = _words(pa.array([self.text]))[0]
        if not len(words):
            raise ValueError(f"template {self.label!r} has no word")
        return words


#: Phrases that name a licence or a reservation of rights.
PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

#: Sentences with which common licences are declared.
NOTICES = (
    Template("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    Template("apache", "licensed under the Apache License, version 2.0"),
    Template("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", least_share=0.8),
    Template("cc-by-nc", "licensed under CC BY-NC"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike license"),
    Template("cc0", "to the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", least_share=0.8),
    Template("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Template("mit", "released under the MIT license"),
    Template("mit", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", least_share=0.8),
    Template("mpl", "this source code form is subject to the terms of the Mozilla Public License", least_share=0.8),
    Template("public-domain", "this work has been released into the public domain"),
)

MATCHES = ArrayType(StructType().add("label", "string").add("first_word", "long").add("n_words", "long").add("share", "double").add("exact", "boolean"))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and every text's first word (n + 1 entries)."""
    data, offsets = flat_utf8(texts)
    data = LOWER[data]
    start, end, rows = word_spans(data, offsets, between=_BETWEEN)
    return span_hashes(data, start, end), rows


@dataclass(frozen=True)
class Vocabulary:
    """The templates' distinct words from the rarest in the corpus to the most frequent."""

    by_hash: np.ndarray
    rank: np.ndarray

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the order, or -1 for a word of no template."""
        at = np.minimum(np.searchsorted(self.by_hash, words), len(self.by_hash) - 1)
        return np.where(self.by_hash[at] == words, self.rank[at], -1)


def vocabulary(texts: DataFrame, templates: Sequence[Template]) -> Vocabulary:
    """Order the templates' words by their number of occurrences in ``texts``, a
    DataFrame of one column."""
    by_hash = np.unique(np.concatenate([t.words for t in templates]))
    every = Vocabulary(by_hash, np.arange(len(by_hash)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(by_hash), np.int64)
        for batch in text_batches(batches, 0):
            found = every.ranks(_words(batch.column(0))[0])
            total += np.bincount(found[found >= 0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(by_hash), np.int64)
    n[counted["word"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    rank = np.empty(len(by_hash), np.int64)
    rank[np.lexsort([by_hash, n])] = np.arange(len(by_hash))
    return Vocabulary(by_hash, rank)


def _blocks(rows: np.ndarray, hits: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the blocks that hold one of the words ``hits``. Blocks of
    ``2 * step`` words begin at every ``step``-th word of a text."""
    row = np.searchsorted(rows, hits, "right") - 1
    first = rows[row] + (hits - rows[row]) // step * step
    first = np.concatenate([first, first - step])
    row = np.concatenate([row, row])
    begins, at = np.unique(first[first >= rows[row]], return_index=True)
    return begins, np.minimum(begins + 2 * step, rows[row[first >= rows[row]][at] + 1])


def _shared(ranks: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray, least: int) -> np.ndarray:
    """How many of the ``wanted`` ranks (sorted) each block holds; 0 if fewer than ``least``."""
    out = np.zeros(len(begin), np.int64)
    none = np.iinfo(np.int64).max
    at = begin[:, None] + np.arange((end - begin).max())
    held = np.where(at < end[:, None], ranks[np.minimum(at, len(ranks) - 1)], -1)
    held = np.sort(np.where(held < 0, none, held), 1)
    held[:, 1:][held[:, 1:] == held[:, :-1]] = none
    size = (held < none).sum(1)
    long = np.flatnonzero(size >= least)
    held, size = np.sort(held[long], 1), size[long]
    # The first common word; from it on, both sides must have enough words left.
    common = np.isin(held[:, : held.shape[1] - least + 1], wanted)
    here = common.argmax(1)
    there = np.searchsorted(wanted, held[np.arange(len(held)), here])
    able = common.any(1) & (np.minimum(size - here, len(wanted) - there) >= least)
    shared = np.isin(held[able], wanted).sum(1)
    out[long[able]] = np.where(shared >= least, shared, 0)
    return out


def matches(ranks: np.ndarray, rows: np.ndarray, vocabulary: Vocabulary, template: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and share of the template for every match in a batch."""
    order = vocabulary.ranks(template.words)
    wanted = np.unique(order)
    least = len(wanted) if template.exact else math.ceil(template.least_share * len(wanted) - 1e-9)
    rare = np.isin(ranks, wanted[: len(wanted) - least + 1])
    step = len(order)
    begin, end = _blocks(rows, np.flatnonzero(rare), step)
    if not len(begin):
        return begin, begin, np.zeros(0)
    shared = _shared(ranks, begin, end, wanted, least)
    found = shared > 0
    begin, end, shared = begin[found], end[found], shared[found]
    if not template.exact:
        return begin, end - begin, shared / len(wanted)
    at = begin[:, None] + np.arange(step + 1)
    at = np.unique(at[at + step <= end[:, None]])
    for i, word in enumerate(order):
        at = at[ranks[at + i] == word]
    return at, np.full(len(at), step), np.ones(len(at))


def find_licences(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, text_col: str = "text") -> DataFrame:
    """The documents with ``n_words`` and ``licences``: for each match its label, first
    word, length in words, share of the template's words, and whether it is a phrase.

    A notice is found in every block that holds enough of it, so one notice can appear
    twice, in neighbouring blocks. Null and empty texts have no words and no match.
    Rows are treated one by one, repeated ones alike. Columns named like the added ones
    are replaced."""
    kept = documents.drop("n_words", "licences")
    names, place = kept.columns, kept.columns.index(text_col)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary(kept.select(text_col), templates))
    kind = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("share", pa.float64()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, place):
            words, rows = _words(batch.column(place))
            ranks = shared.value.ranks(words)
            found = [(i, *matches(ranks, rows, shared.value, t)) for i, t in enumerate(templates)]
            which = np.concatenate([np.full(len(at), i) for i, at, _, _ in found])
            at, length, share = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
            order = np.lexsort([which, at])
            which, at, length, share = which[order], at[order], length[order], share[order]
            row = np.searchsorted(rows, at, "right") - 1
            flat = pa.StructArray.from_arrays(
                [pa.array([templates[i].label for i in which], pa.string()), pa.array(at - rows[row], pa.int64()), pa.array(length, pa.int64()), pa.array(share, pa.float64()),
                 pa.array([templates[i].exact for i in which], pa.bool_())],
                fields=list(kind),
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, rows), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(rows), pa.int64()), lists], [*names, "n_words", "licences"])

    return kept.mapInArrow(run, StructType(list(kept.schema)).add("n_words", "long").add("licences", MATCHES))


def licence_summary(documents: DataFrame) -> DataFrame:
    """Per document: number of words, places of the phrases that name a licence, the
    first and last of them, their labels, all labels, and the best match as a score."""
    found = find_licences(documents.select("doc_id", "text"))
    phrases = F.filter("licences", lambda m: m["exact"])
    starts = F.transform(phrases, lambda m: m["first_word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
