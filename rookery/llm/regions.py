"""Exact comparison of all rows within candidate regions, in bounded blocks.

A region is a set of rows that may be linked. Small regions are packed together
into tasks. A region with more rows than a block is cut into blocks, and every
pair of blocks is a task, so that no task ever holds a whole large region. Tasks
return links that connect what is linked, not all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_regions(rows: DataFrame, regions: DataFrame, block_rows: int, pack_rows: int) -> DataFrame:
    """``rows`` (with a column id) as often as they are compared, with ``pack``
    (the task's group) and ``cell`` (rows of one cell are compared).

    ``regions`` has (id, component); an id may be in several. Rows without a region are left out, and so
    are regions of a single row."""
    sizes = regions.groupBy("component").count().where("count > 1")
    placed = regions.join(sizes, "component").select(
        "id", "component", "count", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")
    )
    packs = max(1, -(-placed.count() // pack_rows))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("own")))).alias("other")
    dealt = placed.withColumn("own", own).select("id", "component", "blocks", "own", other).select(
        "id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "blocks"
    )
    # A cell of a cut region fills a pack of its own; packs of small regions share theirs.
    pack = F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(packs))).otherwise(F.col("cell"))
    return rows.join(dealt.select("id", "cell", pack.alias("pack")), "id")


def region_links(dealt: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) within each cell; ``compare`` gets a cell's rows and returns for
    each the first row that links reach."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")]).combine_chunks()
        cell, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        a, b = [ids[:0]], [ids[:0]]
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > 1:
                root = compare(table.slice(low, high - low))
                moved = np.flatnonzero(root != np.arange(high - low))
                a.append(ids[low:high][root[moved]])
                b.append(ids[low:high][moved])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy("pack").applyInArrow(run, "a long, b long")
