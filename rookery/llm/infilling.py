"""Fill-in-the-middle examples: texts rearranged so that a model learns to write
what belongs between a given beginning and end.

A text is cut into units (lines, each with its line break). Two cut points, drawn
from a hash of the document's id, divide them into prefix, middle and suffix. The
output puts the middle last, behind markers:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle
* ``plain``: the text as it was

Each Arrow batch is one chain of ``pyarrow.compute`` calls over all its units.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.llm.chunks import text_batches

ADDED = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def _meet(a: str, b: str) -> bool:
    """Whether ``b``, or its beginning at the end of ``a``, can be read inside ``a``."""
    return any(b.startswith(a[i:]) or a[i:].startswith(b) for i in range(int(a == b), len(a)))


@dataclass(frozen=True)
class Markers:
    """What stands before each part. A marker must not begin inside another one,
    so that the parts of an output can be told apart."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        every = [self.prefix, self.suffix, self.middle]
        if not all(every) or len(set(every)) < 3 or any(_meet(a, b) for a in every for b in every):
            raise ValueError(f"markers that can be confused: {every}")

    @property
    def pattern(self) -> str:
        return "|".join(f"\\Q{m}\\E" for m in (self.prefix, self.suffix, self.middle))


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All units of all texts, the text of each unit and its ordinal there."""
    pieces = pc.split_pattern(texts, "\n")
    flat, parent = pc.list_flatten(pieces), pc.list_parent_indices(pieces).to_numpy()
    ends = np.append(parent[1:] != parent[:-1], True) if len(parent) else np.zeros(0, bool)
    # Every piece but a text's last one has lost its line break; an empty last piece is no unit.
    flat = pc.binary_join_element_wise(flat, pc.if_else(pa.array(ends), pa.scalar("", flat.type), pa.scalar("\n", flat.type)), pa.scalar("", flat.type))
    real = pc.not_equal(pc.binary_length(flat), 0)
    flat, parent = flat.filter(real), parent[real.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(parent, np.arange(len(texts)))
    return flat, parent, np.arange(len(parent)) - first[parent]


def _joined(units: pa.Array, parent: np.ndarray, keep: np.ndarray, rows: int) -> pa.Array:
    """The kept units of every text, joined again."""
    bounds = np.searchsorted(parent[keep], np.arange(rows + 1))
    lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), units.filter(pa.array(keep)))
    return pc.binary_join(lists, pa.scalar("", units.type))


def rearranged(texts: pa.Array, drawn: list[np.ndarray], markers: Markers, rate: int, suffix_first: int) -> list[pa.Array]:
    """The columns ``ADDED`` of a batch of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    units, parent, ordinal = _units(texts)
    n = np.bincount(parent, minlength=len(texts)).astype(np.int64)
    a, b = drawn[0] % (n + 1), drawn[1] % (n + 1)
    low, high = np.minimum(a, b), np.maximum(a, b)
    plain = (n == 0) | (drawn[2] % 100 >= rate)
    for marker in (markers.prefix, markers.suffix, markers.middle):
        plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    begin, end = ordinal < low[parent], ordinal >= high[parent]
    prefix, middle, suffix = (_joined(units, parent, keep, len(texts)) for keep in (begin, ~begin & ~end, end))
    spm = drawn[3] % 100 < suffix_first
    p, s, m, none = (pa.scalar(x, pa.large_string()) for x in (markers.prefix, markers.suffix, markers.middle, ""))
    output = pc.if_else(
        pa.array(plain), texts,
        pc.if_else(pa.array(spm), pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none), pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)),
    )
    unknown = pa.scalar(None, pa.int64())
    chars = [pc.if_else(pa.array(plain), unknown, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    form = np.where(plain, "plain", np.where(spm, "spm", "psm")).astype(object)
    return [pa.array(n), pa.array(form, pa.string()), *chars, output.cast(pa.string())]


def fill_in_middle(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50, markers: Markers = Markers()
) -> DataFrame:
    """The documents with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``
    and the rearranged text as ``output``.

    ``rate`` percent of the documents are rearranged, of these ``suffix_first``
    percent with the suffix first. Empty and null texts stay plain, and so do those
    that contain a marker; their character counts are null. Rows with the same id
    and text get the same result, and a null id counts as an empty one. Columns
    named like the added ones are replaced."""
    kept = documents.drop(*ADDED)
    names, place = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, place):
            drawn = [c.to_numpy() for c in batch.columns[-4:]]
            added = rearranged(batch.column(place), drawn, markers, rate, suffix_first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *added], [*names, *ADDED])

    schema = StructType(list(kept.schema))
    for name, kind in zip(ADDED, ["long", "string", "long", "long", "string"]):
        schema = schema.add(name, kind)
    # A name longer than all others together clashes with none of them.
    numbers = [n.alias(f"{'_'.join(names)}_{i}") for i, n in enumerate(draws(F.coalesce(F.col(id_col).cast("string"), F.lit("")), seed))]
    return kept.select("*", *numbers).mapInArrow(run, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text, rebuilt from an output and its form."""
    part = F.split(output, markers.pattern, -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def infilling_digests(documents: DataFrame) -> DataFrame:
    """Per document: units, form, lengths of prefix and middle, and the SHA-256 of
    the output and of the text restored from it."""
    made = fill_in_middle(documents.select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
