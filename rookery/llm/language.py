"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, fitted on byte
n-grams, tells on which side of that bit a text's language lies. The language
whose codeword loses least against all bits wins, so a few wrong bits are
corrected, and a close runner-up marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.llm.chunks import LOWER, flat_utf8, mix, text_batches
from rookery.llm.fitting import fit_fold, sample_rows

UNDETERMINED = "und"
#: Labelled rows a model is fitted on at most, about.
FIT_ROWS = 20_000
_GRAM = 3

# Letters and bytes outside ASCII stay; everything else separates words.
_TEXT = np.full(256, 0x20, np.uint8)
_TEXT[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_TEXT[128:] = np.arange(128, 256)
_TEXT = _TEXT[LOWER]


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language. Up to six languages get every way to
    split them in two; more get random splits, with more bits than languages need."""
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        bits = np.array([[(code >> k) & 1 for code in range(1, 2 ** (n - 1))] for k in range(n - 1)] + [[0] * (2 ** (n - 1) - 1)])
    else:
        draw = np.random.default_rng(n)
        width = int(np.ceil(15 * np.log2(n)))
        tries = draw.integers(0, 2, (64, n, width))
        tries = tries[[((t.min(0) < t.max(0)).all()) for t in tries]]
        apart = [min((a != b).sum() for i, a in enumerate(t) for b in t[:i]) for t in tries]
        bits = tries[int(np.argmax(apart))]
    return (2 * bits - 1).astype(np.int8)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # n-gram buckets x bits

    def bits(self, counts: np.ndarray) -> np.ndarray:
        """Every bit's evidence for +1, from n-gram counts (rows x buckets)."""
        n = np.maximum(counts.sum(1, keepdims=True), 1)
        return (counts @ self.weights) / np.sqrt(n)

    def decode(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of the belief, and that of the runner-up."""
        margin = self.bits(counts)
        loss = np.logaddexp(0, -margin[:, None, :] * self.codes[None]).sum(2)
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        belief /= belief.sum(1, keepdims=True)
        order = np.sort(belief, 1)
        return belief.argmax(1), order[:, -1], order[:, -2] if belief.shape[1] > 1 else np.zeros(len(belief))


def gram_counts(texts: pa.Array, buckets: int) -> np.ndarray:
    """Hashed byte n-gram counts of whole texts (rows x buckets)."""
    data, offsets = flat_utf8(texts)
    out = np.zeros((len(offsets) - 1, buckets), np.float32)
    plain = _TEXT[data].astype(np.uint64)
    if len(plain) < _GRAM:
        return out
    code = plain[:-2] << np.uint64(16) | plain[1:-1] << np.uint64(8) | plain[2:]
    with np.errstate(over="ignore"):
        code = (mix(code) >> np.uint64(32)).astype(np.int64) % buckets
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a >= _GRAM:
            out[i] = np.bincount(code[a : b - _GRAM + 1], minlength=buckets)
    return out


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", fit_rows: int = FIT_ROWS, buckets: int = 4096) -> LanguageModel:
    """Fit on about ``fit_rows`` rows that have a text and a language."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(id_col, text_col, lang_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_batches(batches, 0, 1 << 20, 1 << 10):
            counts, langs = gram_counts(batch.column(0), buckets), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs.tolist()):
                # Square roots keep a few long texts from outweighing all others.
                totals[lang] = totals.get(lang, 0) + np.sqrt(counts[langs == lang]).sum(0)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.float64())], ["lang", "gram", "n"])

    counted = sample_rows(rows, id_col, fit_rows).select(text_col, lang_col).mapInArrow(count, "lang string, gram int, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted.lang.unique())
    table = np.zeros((len(languages), buckets))
    table[np.searchsorted(languages, counted.lang.to_numpy(str)) if languages else [], counted.gram] = counted.n
    share = np.log((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * buckets)) if languages else table
    codes = codewords(len(languages))
    # A bit's classifier weighs an n-gram by its log odds between the two sides.
    weights = np.stack([share[codes[:, b] > 0].mean(0) - share[codes[:, b] < 0].mean(0) if len(languages) > 1 else np.zeros(buckets) for b in range(codes.shape[1])], 1)
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text", ambiguous_below: float = 0.9) -> DataFrame:
    """The documents with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    A text without any letter, a null text, and every text when no language was
    learned get ``und`` with score 0. Columns of those names are replaced."""
    added = ["lang_pred", "lang_score", "lang_ambiguous"]
    kept = documents.drop(*added)
    names_in, place = kept.columns, kept.columns.index(text_col)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, place, 1 << 20, 1 << 10):
            model = shared.value
            texts = batch.column(place)
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            if model.languages:
                best, score, second = model.decode(gram_counts(texts, len(model.weights)))
                names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
                score = np.where(lettered, score, 0.0)
                unsure = ~lettered | (score < ambiguous_below)
            else:
                names, score, unsure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(unsure)], [*names_in, *added])

    schema = StructType(list(kept.schema)).add("lang_pred", "string").add("lang_score", "double").add("lang_ambiguous", "boolean")
    return kept.mapInArrow(run, schema)


def predict_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the rows outside the held-out fold."""
    model = fit_languages(documents.where(fit_fold()))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (~fit_fold()).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous"
    )
