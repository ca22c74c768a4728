"""Near-duplicate embeddings with a forest of random-projection trees.

Every tree halves the space again and again at the median of a random
projection. Vectors close to a split go to both sides, and several trees make up
for pairs that a split still parts. Only vectors that share a leaf are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.components import components, smallest_reachable
from rookery.llm.fitting import sample_rows
from rookery.llm.vectors import matrix, usable_vectors
from rookery.session import checkpoint_root

#: Vectors that the splits are chosen from at most, about. All vectors pass the trees.
FIT_ROWS = 20_000
_LEAST_SAMPLE = 16


@dataclass(frozen=True)
class Forest:
    """Splits of all trees. ``below[n]`` are the nodes at either side of node n;
    a leaf is a negative number, unique in the forest."""

    roots: list[int]
    direction: np.ndarray
    middle: np.ndarray
    below: np.ndarray
    spill: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (row, leaf) that the unit vectors reach."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        todo = [(root, np.arange(len(unit))) for root in self.roots]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                done.append((rows, np.full(len(rows), -node)))
                continue
            side = unit[rows] @ self.direction[node] - self.middle[node]
            todo += [(int(self.below[node, 0]), rows[side < self.spill]), (int(self.below[node, 1]), rows[side >= -self.spill])]
        row, leaf = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def grow_forest(sample: np.ndarray, total: int, trees: int, leaf_rows: int, seed: int = 5) -> Forest:
    """Trees whose leaves hold about ``leaf_rows`` of ``total`` vectors like the
    sample. Splits stop where the sample gets too thin to tell a median."""
    draw = np.random.default_rng(seed)
    width = sample.shape[1]
    spill = 0.16 / np.sqrt(max(width, 1))
    direction, middle, below, roots, leaves = [], [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) < _LEAST_SAMPLE or len(rows) / len(sample) * total <= leaf_rows:
            leaves += 1
            return -leaves
        ray = draw.normal(size=width)
        ray /= np.linalg.norm(ray)
        side = sample[rows] @ ray
        node, cut = len(direction), float(np.median(side))
        direction.append(ray)
        middle.append(cut)
        below.append((0, 0))
        below[node] = (grow(rows[side < cut]), grow(rows[side >= cut])) if (side < cut).any() else (-1, -1)
        if below[node] == (-1, -1):  # all alike: nothing to split
            direction.pop(), middle.pop(), below.pop()
            leaves += 1
            return -leaves
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(roots, np.array(direction).reshape(-1, width), np.array(middle), np.array(below, np.int64).reshape(-1, 2), spill)


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95, trees: int = 8, leaf_rows: int = 500, block_rows: int = 2000) -> DataFrame:
    """(id, n_links, component_id, kept) per vector.

    Vectors are linked when their cosine is at least ``least_cosine``. Null, empty
    and zero vectors and those with null or non-finite components link with nothing.
    Shorter vectors count as filled up with zeros. Equal vectors are compared once
    and count each other as links. Leaves larger than a block are compared block by
    block. Ids must be distinct integers."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    good = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    same = [F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b")]
    keyed = good.select("id", "vector", *same).checkpoint()
    classes = keyed.groupBy("hash_a", "hash_b").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    member = keyed.select("id", "hash_a", "hash_b").join(classes, ["hash_a", "hash_b"]).select("id", "class", "copies").checkpoint()
    single = keyed.select("id", "vector").join(member.where("id = class").select("id", "copies"), "id")
    total = member.where("id = class").count()
    sample = matrix(sample_rows(single, "id", FIT_ROWS).select("vector").toArrow()["vector"]) if total else np.zeros((0, 1))
    width = sample.shape[1]
    forest = spark.sparkContext.broadcast(grow_forest(_units(sample), total, trees, leaf_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _units(matrix(batch.column(1), width))
                row, leaf = forest.value.leaves(unit[:, :width])
                bounds = np.searchsorted(row, np.arange(len(unit) + 1))
                leaves = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaf, pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["id", "vector", "copies", "leaves"])

    placed = single.mapInArrow(place, "id long, vector array<double>, copies long, leaves array<long>").checkpoint()
    blocks = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    cells = (
        placed.select("id", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "leaf", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    # Dealt by id first, so that the blocks of a large leaf go to different tasks.
    dealt = placed.join(cells, "id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids, own, copies = (table[c].to_numpy() for c in ("id", "own", "copies"))
        leaf, crossed = table["leaf"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
        unit = _units(matrix(table["vector"]))
        # Single precision tells which vectors can have a neighbour; double precision decides.
        rough = unit.astype(np.float32)
        close = rough @ rough.T >= least_cosine - 1e-4
        np.fill_diagonal(close, False)
        some = np.flatnonzero(close.any(1))
        ids, own, copies, unit = ids[some], own[some], copies[some], unit[some]
        near = unit @ unit.T >= least_cosine
        np.fill_diagonal(near, False)
        if crossed:
            near &= own[:, None] != own[None]
        # A pair that shares several leaves counts in the first of them only.
        reached = matrix(table["leaves"].take(pa.array(some))).astype(np.int64)
        row, place = np.nonzero((reached > 0) & (reached < leaf))
        earlier, place = np.unique(reached[row, place], return_inverse=True)
        member = np.zeros((len(ids), len(earlier)), np.float32)
        member[row, place] = 1
        member = member[:, member.sum(0) > 1]
        links = ((near & (member @ member.T == 0)) @ copies.astype(np.float64)).astype(np.int64)
        root = smallest_reachable(near)
        told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"a": ids[root[told]], "b": ids[told], "links": links[told]})

    found = dealt.groupBy("leaf", "low", "high").applyInArrow(compare, "a long, b long, links long").checkpoint()
    counts = found.groupBy(F.col("b").alias("class")).agg(F.sum("links").alias("links"))
    reached = components(found.select("a", "b")).withColumnRenamed("id", "class")
    result = member.join(counts, "class", "left").join(reached, "class", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    )
    return vectors.select(F.col(id_col).cast("long").alias("id")).join(result, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept")
    )
