"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the character n-grams that labelled examples show
to be telling. The exact nearest examples by cosine come from an inverted index
whose postings are cut into blocks with a stored maximum weight: blocks that
can't beat the examples found so far are skipped. Their labels vote by
similarity, and come back as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rookery.llm.chunks import flat_utf8, mix, text_batches
from rookery.llm.fitting import fit_fold, sample_rows
from rookery.llm.language import _TEXT
from rookery.operators.sizing import broadcast_if_small

#: Labelled examples in an index at most, about.
FIT_ROWS = 12_000
#: Terms at most; those that tell the labels apart best.
MOST_TERMS = 4096
_GRAM, _BITS, _BLOCK = 5, 22, 128
#: Blocks are skipped one by one where at most one in so many is left.
_FEW = 32


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte n-gram that starts at every position, -1 where none fits
    into its text, and the texts' offsets. Words are separated by one blank byte."""
    data, offsets = flat_utf8(texts)
    # A blank around each text lets n-grams tell the first and last letters of words.
    n = len(offsets) - 1
    plain = np.full(len(data) + 2 * n + 8, 0x20, np.uint8)
    bounds = offsets + 2 * np.arange(n + 1)
    letters = _TEXT[data]
    for at, a, b in zip((bounds[:-1] + 1).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        plain[at : at + b - a] = letters[a:b]
    total = int(bounds[-1])
    with np.errstate(over="ignore"):
        window = np.ndarray(total, np.uint64, plain, strides=(1,)) & np.uint64((1 << 8 * _GRAM) - 1)
        code = (mix(window) >> np.uint64(64 - _BITS)).astype(np.int32)
    for k in range(1, _GRAM):
        late = bounds[1:] - k
        code[late[late >= bounds[:-1]]] = -1
    return code, bounds


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples as an inverted index with block maxima.

    ``slots`` are examples in index order; a term's postings hold slots and unit
    weights, ``cuts[t, b]`` says where its postings of block b begin and
    ``peaks[t, b]`` is their largest weight."""

    grams: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    peaks: np.ndarray
    silent: float  # share of label 1 among examples without any term
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Slots and cosines of the k most similar examples, exactly; equal
        cosines go to the smaller slot. Examples that share no term are left out."""
        bound = weights @ self.peaks[terms]
        best_slots, best = np.zeros(0, np.int64), np.zeros(0)
        order, step = np.argsort(-bound, kind="stable"), 4
        # Blocks are scored in growing groups, the most promising first.
        while len(order):
            order = order[bound[order] > (best[-1] - 1e-6 if len(best) == k else 0)]
            if step > 4 and len(order) * _FEW > len(bound):
                # Too many are left for skipping to pay: a term's postings are read faster in one piece.
                score, order = self._all_scores(terms, weights), order[:0]
                best_slots, best = best_slots[:0], best[:0]
            else:
                blocks, order = order[:step], order[step:]
                begin = self.cuts[terms[:, None], blocks].ravel()
                size = self.cuts[terms[:, None], blocks + 1].ravel() - begin
                posting = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
                score = np.bincount(self.slots[posting], self.weights[posting] * np.repeat(np.repeat(weights, len(blocks)), size))
            found = np.flatnonzero(score)
            if len(found) > k:
                found = found[score[found] >= np.partition(score[found], -k)[-k]]
            best, best_slots = np.concatenate([best, score[found]]), np.concatenate([best_slots, found])
            first = np.lexsort((best_slots, -best))[:k]
            best, best_slots = best[first], best_slots[first]
            step *= 2
        return best_slots, best

    def _all_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The cosine of every example."""
        score = np.zeros(len(self.ids))
        for weight, begin, end in zip(weights.tolist(), self.cuts[terms, 0].tolist(), self.cuts[terms, -1].tolist()):
            score[self.slots[begin:end]] += self.weights[begin:end] * weight
        return score

    def vote(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        """Probability of label 1, and the evidence for it. The neighbours vote
        with their squared cosines against half a vote for the prior."""
        if not len(terms):
            return self.silent, terms, weights
        slots, cosine = self.nearest(terms, weights, k)
        votes = cosine**2
        score = (votes @ self.labels[slots] + 0.5 * self.prior) / (votes.sum() + 0.5)
        return float(score), self.ids[slots], cosine


def term_vectors(texts: pa.Array, place: np.ndarray, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's terms and unit TF-IDF weights (1 + log of the count, times idf)."""
    code, bounds = gram_codes(texts)
    hit = np.flatnonzero(place[code] >= 0)
    hit = hit[code[hit] >= 0]
    term, row = place[code[hit]], np.searchsorted(bounds, hit, "right") - 1
    pair, count = np.unique(row * len(idf) + term, return_counts=True)
    row, term = pair // max(len(idf), 1), pair % max(len(idf), 1)
    weight = (1 + np.log(count)) * idf[term]
    cut = np.searchsorted(row, np.arange(len(bounds)))
    return [(term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum()) if b > a else weight[a:b]) for a, b in zip(cut[:-1], cut[1:])]


def _places(grams: np.ndarray) -> np.ndarray:
    place = np.full(1 << _BITS, -1, np.int16)
    place[grams] = np.arange(len(grams))
    return place


def _telling(with_one: np.ndarray, with_any: np.ndarray, ones: int, total: int) -> np.ndarray:
    """Log-likelihood ratio of each term against the label, whichever label it tells for."""
    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-12)), 0)

    share = ones / total
    zero, absent = with_any - with_one, total - with_any
    return 2 * (part(with_one, with_any * share) + part(zero, with_any * (1 - share)) + part(ones - with_one, absent * share) + part(total - ones - zero, absent * (1 - share)))


def fit_examples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_rows: int = FIT_ROWS, least_ratio: float = 15.0) -> ExampleIndex:
    """Index about ``fit_rows`` examples. Rows without a label are skipped; null
    texts are empty. Terms for either label are kept if their likelihood ratio is at
    least ``least_ratio``. That is low enough for a few hundred examples of label 1;
    with many examples more terms pass, and the ``MOST_TERMS`` best are taken."""
    rows = sample_rows(labelled.where(F.col(label_col).isNotNull()).select(id_col, text_col, label_col), id_col, fit_rows).checkpoint()
    spark = labelled.sparkSession
    counts = {int(r[0]): r[1] for r in rows.groupBy((F.col(label_col) > 0).cast("int")).count().collect()}
    ones, total = counts.get(1, 0), sum(counts.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << _BITS), np.int32)
        for batch in text_batches(batches, 1, 1 << 20):
            code, bounds = gram_codes(batch.column(1))
            for label, a, b in zip(batch.column(2).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.unique(code[a:b])
                seen[int(label > 0), own[own >= 0]] += 1
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[1, at]), pa.array(seen[:, at].sum(0, dtype=np.int32))], ["gram", "ones", "n"])

    counted = rows.mapInArrow(count, "gram int, ones int, n int").groupBy("gram").agg(F.sum("ones").alias("ones"), F.sum("n").alias("n"))
    # At least three examples must show a term; that alone leaves a small part.
    counted = counted.where("n >= 3").select("gram", "ones", "n").toPandas()
    ratio = _telling(counted.ones.to_numpy(), counted.n.to_numpy(), ones, total) if total else np.zeros(0)
    chosen = np.argsort(-ratio, kind="stable")[:MOST_TERMS]
    chosen = chosen[ratio[chosen] >= least_ratio]
    grams, idf = counted.gram.to_numpy(np.int64)[chosen], np.log(1 + total / counted.n.to_numpy()[chosen])
    shared = spark.sparkContext.broadcast((grams, idf))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, idf = shared.value
        place = _places(grams)
        for batch in text_batches(batches, 1, 1 << 20):
            found = term_vectors(batch.column(1), place, idf)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(x > 0) for x in batch.column(2).to_pylist()], pa.int32()), pa.array([t.tolist() for t, _ in found], pa.list_(pa.int32())), pa.array([w.tolist() for _, w in found], pa.list_(pa.float64()))],
                ["id", "label", "terms", "weights"],
            )

    found = rows.mapInArrow(vectors, f"id {rows.schema[0].dataType.simpleString()}, label int, terms array<int>, weights array<double>").toPandas()
    return _index(found, grams, idf, ones / total if total else 0.0)


def _index(found, grams: np.ndarray, idf: np.ndarray, prior: float) -> ExampleIndex:
    heard = found.terms.map(len).to_numpy(np.int64) > 0
    quiet = found.label.to_numpy()[~heard]
    found = found[heard]
    # Examples with the same heaviest term stand together, so block maxima differ and prune.
    heaviest = np.array([t[int(np.argmax(w))] for t, w in zip(found.terms, found.weights)], np.int64)
    found = found.iloc[np.lexsort((found.id.to_numpy(), heaviest))]
    size = found.terms.map(len).to_numpy(np.int64)
    slots = np.repeat(np.arange(len(found)), size)
    terms = np.concatenate([*found.terms, np.zeros(0, np.int64)]).astype(np.int64)
    weights = np.concatenate([*found.weights, np.zeros(0)])
    order = np.lexsort((slots, terms))
    slots, terms, weights = slots[order], terms[order], weights[order]
    blocks = -(-len(found) // _BLOCK)
    key = terms * (blocks + 1) + slots // _BLOCK
    cuts = np.searchsorted(key, np.arange(len(grams) * (blocks + 1))).reshape(len(grams), blocks + 1)
    peaks = np.zeros((len(grams), blocks))
    np.maximum.at(peaks, (terms, slots // _BLOCK), weights)
    return ExampleIndex(grams, idf, found.id.to_numpy(), found.label.to_numpy(np.float64), slots, weights, cuts, peaks, float((quiet.sum() + prior) / (len(quiet) + 1)), prior)


def score_toxicity(documents: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text", neighbours: int = 15, keep_columns: bool = False) -> DataFrame:
    """(id, toxicity, evidence) per document; evidence lists the voting examples
    and their cosines. Null and empty texts get the score of texts without any term.
    With ``keep_columns`` the documents' other columns come along, but for those
    named toxicity and evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    rest = [c for c in documents.columns if keep_columns and c not in (id_col, "toxicity", "evidence")]
    documents = documents.select(id_col, F.col(text_col).alias("scored_text_"), *rest)
    schema = StructType([f for f in documents.schema if f.name != "scored_text_"]).add("toxicity", "double").add("evidence", ArrayType(StructType().add("id", "long").add("cosine", "double")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        place = _places(index.grams)
        evidence = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64())]))
        for batch in text_batches(batches, 1, 1 << 20):
            votes = [index.vote(t, w, neighbours) for t, w in term_vectors(batch.column(1), place, index.idf)]
            proof = [[{"id": int(i), "cosine": float(c)} for i, c in zip(ids, cosines)] for _, ids, cosines in votes]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array([v[0] for v in votes], pa.float64()), pa.array(proof, evidence)], schema.names)

    return documents.mapInArrow(run, schema)


def labelled_texts(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """About ``fit_rows`` documents outside the held-out fold, with their label."""
    known = sample_rows(labels.where(fit_fold() & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", fit_rows)
    return documents.select("doc_id", "text").join(broadcast_if_small(known), "doc_id")


def toxicity_predictions(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score and prediction of every document, learned outside the held-out fold."""
    scored = score_toxicity(documents, fit_examples(labelled_texts(documents, labels)))
    return scored.select(
        "doc_id", (~fit_fold()).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "evidence"
    )
