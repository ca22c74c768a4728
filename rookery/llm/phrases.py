"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined by partitioning (SON). A phrase that is frequent in the
corpus is, in at least one shard, frequent for the shard's size. So every shard mines
all its phrases at a support lowered to its share of the words, the phrases found in
any shard are the candidates, and one more scan counts every candidate exactly.

Phrases of one word, two words and so on are mined in turn: a phrase can only be
frequent if the shorter phrases within it are, which spares each shard most of its
rare phrases. What is known about shorter phrases travels to the shards as a bitmap
of hashes with a fixed largest size. It can let a rare phrase through, never lose
a frequent one, and the final counts are those of the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.chunks import LOWER, flat_utf8, mix, span_hashes, text_batches, word_spans
from rookery.session import checkpoint_root

UNKNOWN_LANG = "und"
#: Words of one language in a shard at most.
SHARD_WORDS = 1 << 16
#: Texts are read in batches of this size; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
#: The bitmap of candidates has at most this many bits (32 MB).
MOST_BITS = 28
#: Slots of 64 bits that are collected as one row.
PACKED_SLOTS = 1 << 13

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  # lower-cased bytes, tabs as blanks
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray  # equal for words that no text end or punctuation parts
    lang: np.ndarray  # index into langs
    langs: list[str]
    code: np.ndarray  # hash of language and word

    def longer(self, code: np.ndarray, words: int) -> np.ndarray:
        """Codes of the phrases of ``words`` words, from those of one word fewer."""
        with np.errstate(over="ignore"):
            return mix(code[:-1] * np.uint64(31) + self.code[words - 1 :])


def words_of(texts: pa.Array, langs: pa.Array) -> Words:
    data, offsets = flat_utf8(texts)
    data = LOWER[data]
    data[data == 0x09] = 0x20
    start, end, rows = word_spans(data, offsets, between=_BREAK | _BLANK)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    piece = np.cumsum(_BREAK[data])[start] + row if len(start) else row
    named = langs.cast(pa.string()).fill_null(UNKNOWN_LANG).dictionary_encode()
    names = named.dictionary.to_pylist()
    raw = np.frombuffer("".join(names).encode(), np.uint8)
    ends = np.cumsum([0, *(len(n.encode()) for n in names)])
    lang = named.indices.to_numpy()[row]
    with np.errstate(over="ignore"):
        code = mix(span_hashes(data, start, end) + span_hashes(raw, ends[:-1], ends[1:])[lang] * np.uint64(0x9E3779B97F4A7C15))
    return Words(data, start, end, piece, lang, names, code)


@dataclass(frozen=True)
class Candidates:
    """A set of phrase hashes that may hold a few more than were put in."""

    slots: np.ndarray  # 64 bits each

    def holds(self, code: np.ndarray) -> np.ndarray:
        at = code & np.uint64(64 * len(self.slots) - 1)
        return (self.slots[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def with_codes(self, codes: DataFrame) -> Candidates:
        """Add the hashes in column ``code``. The executors set the bits and return
        them packed, so that what is collected is no larger than the set."""
        at = F.col("code").bitwiseAND(64 * len(self.slots) - 1)
        bits = codes.groupBy(F.shiftright(at, 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits"))
        span = min(len(self.slots), PACKED_SLOTS)

        def packed(table: pa.Table) -> pa.Table:
            slot, part = table["slot"].to_numpy(), np.zeros(span, np.int64)
            part[slot % span] = table["bits"].to_numpy()
            return pa.table({"first": [int(slot[0] // span * span)], "part": pa.array([part.tobytes()], pa.binary())})

        slots = self.slots.copy()
        for row in bits.groupBy(F.floor(F.col("slot") / span).alias("span")).applyInArrow(packed, "first long, part binary").collect():
            slots[row.first : row.first + span] |= np.frombuffer(row.part, np.uint64)
        return Candidates(slots)

    @classmethod
    def sized(cls, words: int) -> Candidates:
        """An empty set with 64 bits or more for each frequent word, within the limit."""
        return cls(np.zeros(1 << max(4, min(MOST_BITS - 6, words.bit_length())), np.uint64))


def _phrases(words: Words, known: Candidates, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the lengths, where phrases begin whose shorter parts are all
    candidates, and their codes."""
    code, fits = words.code, np.ones(len(words.code), bool)
    for n in range(1, min(lengths.stop, len(words.code) + 1)):
        if n > 1:
            fits &= known.holds(code)
            code = words.longer(code, n)
            fits = fits[:-1] & fits[1:] & (words.piece[n - 1 :] == words.piece[: len(code)])
        if n in lengths:
            yield n, np.flatnonzero(fits), code[fits]


def _hashes(code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n, pa.int64())], ["code", "n"])


def _single_words(documents: DataFrame) -> DataFrame:
    """(lang, code, n): how often each word occurs in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0, BATCH_BYTES):
            words = words_of(batch.column(0), batch.column(1))
            code, first, n = np.unique(words.code, return_index=True, return_counts=True)
            lang = pa.array(words.langs, pa.string()).take(pa.array(words.lang[first]))
            yield pa.RecordBatch.from_arrays([lang, pa.array(code.view(np.int64)), pa.array(n, pa.int64())], ["lang", "code", "n"])

    return documents.mapInArrow(run, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _mined(documents: DataFrame, length: int, support: int, totals: dict[str, int], known: Candidates) -> DataFrame:
    """(code) of the phrases of one length that are frequent in some shard.

    A shard holds up to ``SHARD_WORDS`` words of one language. In a large language even
    a full shard has so small a part of the words that its local support is 1. Its
    shards report every phrase, so their counts can be summed, and only phrases whose
    sum reaches the support stay candidates."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((known, totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = shared.value
        for batch in text_batches(batches, 0, BATCH_BYTES):
            words = words_of(batch.column(0), batch.column(1))
            total = np.array([totals[name] for name in words.langs])
            whole = (support - 1) * SHARD_WORDS < total
            for _, at, codes in _phrases(words, known, range(length, length + 1)):
                lang = words.lang[at]
                yield _hashes(*np.unique(codes[whole[lang]], return_counts=True))
                for i in np.flatnonzero(~whole):
                    own = codes[lang == i]
                    for shard in np.array_split(own, 1 + len(own) // SHARD_WORDS):
                        code, n = np.unique(shard, return_counts=True)
                        # All shards together miss at most support - 1 occurrences of a phrase that none reports.
                        code = code[n > (support - 1) * len(shard) // total[i]]
                        yield _hashes(code, np.full(len(code), support))

    found = documents.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= support).select("code")


def _counted(documents: DataFrame, longest: int, known: Candidates) -> DataFrame:
    """(lang, phrase, words, n): exact occurrences of every candidate."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0, BATCH_BYTES):
            words, known = words_of(batch.column(0), batch.column(1)), shared.value
            raw = words.data.tobytes()
            for length, at, codes in _phrases(words, known, range(1, longest + 1)):
                keep = known.holds(codes)
                code, first, n = np.unique(codes[keep], return_index=True, return_counts=True)
                at = at[keep][first]
                texts = _texts(raw, words, at, length)
                lang = pa.array(words.langs, pa.string()).take(pa.array(words.lang[at]))
                yield pa.RecordBatch.from_arrays(
                    [lang, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.full(len(at), length, np.int32)), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"]
                )

    return documents.mapInArrow(run, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _texts(raw: bytes, words: Words, at: np.ndarray, length: int) -> list[bytes]:
    """The phrases' words, each pair joined by one blank."""
    single = words.start[at + length - 1] - words.start[at] == sum((words.end[at + i] - words.start[at + i] + 1 for i in range(length - 1)), np.zeros(len(at), np.int64))
    out = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at + length - 1].tolist())]
    for i in np.flatnonzero(~single).tolist():
        out[i] = b" ".join(out[i].split())
    return out


def frequent_phrases(documents: DataFrame, longest: int = 4, support: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``support`` occurrences in
    a language, as (lang, phrase, words, n), and every language's word count, as
    (lang, total). Both are written to the shared folder and read back.

    Words are runs without blanks and tabs, with A-Z lower-cased. ``.,;:!?`` and line
    breaks end a phrase. Overlapping occurrences all count. Null texts have no words,
    and a null language is ``und``. Repeated rows count as often as they occur."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    documents = documents.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    single = _single_words(documents).checkpoint()
    total = single.groupBy("lang").agg(F.sum("n").alias("total")).checkpoint()
    totals = {r.lang: r.total for r in total.collect()}  # one row per language
    frequent = single.where(F.col("n") >= support).select("code")
    known = Candidates.sized(frequent.count()).with_codes(frequent)
    for length in range(2, longest + 1):
        known = known.with_codes(_mined(documents, length, support, totals, known))
    return _counted(documents, longest, known).where(F.col("n") >= support).checkpoint(), total


def collocations(
    documents: DataFrame, top: int = 2000, longest: int = 4, support: int = 30, covered: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how tightly they hold
    together: (lang, rank, phrase, a, l, r, n, score).

    A phrase seen ``a`` times is cut where its two parts, seen ``l`` and ``r`` times,
    hold together least; ``score`` is 2,000,000 * a / (l + r), rounded down. A phrase
    is left out if a longer frequent phrase around it has at least ``covered`` percent
    of its occurrences. Without any frequent phrase there are no rows."""
    counts, total = frequent_phrases(documents, longest, support, text_col, lang_col)
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("w"))

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"), F.expr("array_join(slice(w, k + 1, size(w) - k), ' ')").alias("rest")
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals: the products can pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "size", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
    around = inner.groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    hidden = F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {covered}")
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~hidden).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(total.withColumnRenamed("total", "n"), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
