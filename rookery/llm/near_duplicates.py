"""Near-duplicate documents with a forest of sorted MinHash signatures.

Every tree of the forest sorts all signatures by its own hash functions. Similar
texts share long prefixes and so stand side by side; neighbours with a common
prefix are candidates. Where a text has no neighbour at the usual depth, a prefix
one hash shorter is enough. Texts that only share a template stand side by side too,
so candidates with one prefix are told apart by their whole signatures. What is left
only tells which texts to compare: links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.chunks import mix, text_batches
from rookery.llm.components import components, smallest_reachable
from rookery.llm.regions import deal_regions, region_links
from rookery.llm.shingles import minhashes, shingle_sets
from rookery.operators.sizing import broadcast_if_small
from rookery.session import checkpoint_root

TREES, DEPTH, LEAST_DEPTH = 10, 6, 3
#: Of all 60 hashes, those that candidates have in common at least. Texts with four fifths
#: of their shingles in common have fewer in about 3 of a million cases.
LEAST_EQUAL = 33
_FOUND = ["id", "component", "tree", "label"]


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, labels, sketch): the size of each text's shingle set,
    two hashes that identify the set, its label in every tree, and a byte of each hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 20):
            sets, bounds = shingle_sets(batch.column(1), width)
            total = np.concatenate([[np.uint64(0)], np.cumsum(sets)])
            folded = np.concatenate([[np.uint64(0)], np.cumsum((sets >> np.uint64(7)) * (sets | np.uint64(1)))])
            hashes = minhashes(sets, bounds, TREES * DEPTH).astype(">u4")
            rows = len(bounds) - 1
            flat = pa.Array.from_buffers(pa.binary(4 * DEPTH), rows * TREES, [None, pa.py_buffer(hashes.tobytes())]).cast(pa.binary())
            labels = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * TREES, pa.int32()), flat)
            sketch = pa.Array.from_buffers(pa.binary(TREES * DEPTH), rows, [None, pa.py_buffer(hashes.astype(np.uint8).tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)), pa.array((folded[bounds[1:]] - folded[bounds[:-1]]).view(np.int64)), labels, sketch],
                ["id", "n_shingles", "set_a", "set_b", "labels", "sketch"],
            )

    return documents.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, labels array<binary>, sketch binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among rows sorted by (tree, label, id), as (id, component): rows that
    stand beside one with a common prefix, by tree and prefix. The first and last row
    come back too, with their label, so that neighbours in different tasks are found."""
    last: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        first = last is None
        rows = batch if first else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        ids, tree = rows.column(2).to_numpy(), rows.column(0).to_numpy()
        label = np.frombuffer(b"".join(rows.column(1).to_pylist()), ">u4").reshape(len(ids), DEPTH)
        same = np.logical_and.accumulate(label[1:] == label[:-1], axis=1).sum(1) * (tree[1:] == tree[:-1])
        around = np.maximum(np.append(same, 0), np.append(0, same))
        lone = np.minimum(around[1:], around[:-1]) < LEAST_DEPTH
        for depth, joined in ((LEAST_DEPTH, same >= LEAST_DEPTH), (LEAST_DEPTH - 1, (same == LEAST_DEPTH - 1) & lone)):
            at = np.flatnonzero(np.append(joined, False) | np.append(False, joined))
            name = np.full(len(at), depth, np.uint64) + tree[at].astype(np.uint64) * np.uint64(DEPTH)
            for k in range(depth):
                name = mix(name + label[at, k].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(name.view(np.int64)), pa.nulls(len(at), pa.int32()), pa.nulls(len(at), pa.binary())], _FOUND)
        last = rows.slice(len(ids) - 1)
        if first:
            yield _border(rows.slice(0, 1))
    if last is not None:
        yield _border(last)


def _border(row: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([row.column(2), row.column(2), row.column(0).cast(pa.int32()), row.column(1)], _FOUND)


def _alike(table: pa.Table) -> np.ndarray:
    """For each row (column sketch), the first row that is reached by signatures with enough equal hashes."""
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
    adjacent = np.empty((len(sketch), len(sketch)), bool)
    for low in range(0, len(sketch), 16):
        adjacent[low : low + 16] = (sketch[low : low + 16, None] == sketch).sum(2, dtype=np.uint8) >= LEAST_EQUAL
    return smallest_reachable(adjacent)


def candidates(signed: DataFrame, block_rows: int = 512) -> DataFrame:
    """Links (a, b) that connect rows which stand side by side in some tree and have
    similar signatures."""
    kind = "id long, component long, tree int, label binary"
    rows = signed.select("id", F.posexplode("labels").alias("tree", "label")).select("tree", "label", "id")
    # The id is part of the order, so that equal labels, however many, spread over tasks.
    sorted_rows = rows.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
    found = sorted_rows.mapInArrow(_neighbours, kind).checkpoint()
    borders = found.where("label is not null").select("tree", "label", "id")
    across = borders.coalesce(1).sortWithinPartitions("tree", "label", "id").mapInArrow(_neighbours, kind)
    runs = found.unionByName(across).where("label is null").select("id", "component").distinct().checkpoint()
    return region_links(deal_regions(signed.select("id", "sketch"), runs, block_rows, 16 * block_rows), _alike)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The intersection sizes of all pairs of sets (sorted arrays without repeats)."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(fresh[shared]) - 1
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        out += member @ member.T
    return np.rint(out).astype(np.int64)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, block_rows: int = 256) -> DataFrame:
    """(id, n_shingles, component_id, kept) per document.

    Texts are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. The component is the smallest id that
    links reach; its document is the one kept. Null, empty and blank texts have no
    shingles and link with nothing. Ids must be distinct integers."""
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = signatures(texts, width).checkpoint()
    # Equal sets are one class, compared through its smallest id only.
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    copies = signed.drop("labels", "sketch").join(classes.where("copies > 1"), same).select("id", "class").where("id <> class").checkpoint()
    single = signed.where("n_shingles > 0").join(copies.select("id"), "id", "left_anti")
    regions = components(candidates(single))

    def compare(table: pa.Table) -> np.ndarray:
        sets = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        size = np.array([len(s) for s in sets])
        both = overlaps(sets)
        return smallest_reachable(100 * both >= percent * (size[:, None] + size[None] - both))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 1 << 20):
            sets, bounds = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64)))], ["id", "shingles"])

    compared = texts.join(broadcast_if_small(regions.select("id")), "id").mapInArrow(full_sets, "id long, shingles array<long>")
    links = region_links(deal_regions(compared, regions, block_rows, 4 * block_rows), compare)
    found = components(links.unionByName(copies.select(F.col("class").alias("a"), F.col("id").alias("b"))))
    return signed.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept")
    )


def shingle_groups(documents: DataFrame) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(documents, width=4)
