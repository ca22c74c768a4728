"""Connected components of links between rows, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import checkpoint_root


#: Links that one task can finish: a few megabytes. More are contracted first.
FINISH_LINKS = 200_000


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: from each to the smallest that it reaches."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return ids[label], ids


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The component of every id among few links."""
    rows = list(batches)
    if not rows:
        return
    a, b = (np.concatenate([r.column(c).to_numpy() for r in rows]) for c in (0, 1))
    component, ids = spanning(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(component)], ["id", "component"])


def components(links: DataFrame, finish_links: int = FINISH_LINKS) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b, longs); the
    component is the smallest id that links reach.

    While there are many links, every id joins its smallest neighbour in rounds, and
    the links between the joined ids remain. Stars vanish in one round, chains in a logarithmic number.
    Rounds are checkpointed in the shared folder, so lost executors cost one round."""
    checkpoint_root(links.sparkSession)
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    found = None
    while edges.count() > finish_links:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("low"))
        if found is None:
            found = joined.select("id", F.col("low").alias("component")).checkpoint()
            joined = found.withColumnRenamed("component", "low")
        else:
            joined = joined.checkpoint()
            found = (
                found.join(joined.withColumnRenamed("id", "component"), "component", "left")
                .select(found.id, F.coalesce("low", found.component).alias("component"))
                .checkpoint()
            )
        edges = (
            edges.join(joined.select(F.col("id").alias("a"), F.col("low").alias("x")), "a")
            .join(joined.select(F.col("id").alias("b"), F.col("low").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where("a < b").distinct().checkpoint()
        )
    rest = edges.coalesce(1).mapInArrow(_finish, "id long, component long").checkpoint()
    if found is None:
        return rest
    last = rest.select(F.col("id").alias("component"), F.col("component").alias("low"))
    return found.join(last, "component", "left").select("id", F.coalesce("low", "component").alias("component"))


def smallest_reachable(adjacent: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row that it reaches."""
    label = np.arange(len(adjacent))
    while True:
        low = np.minimum(np.where(adjacent, label[None], len(label)).min(1, initial=len(label)), label)
        low = low[low]
        if (low == label).all():
            return label
        label = low
