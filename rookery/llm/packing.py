"""Best-fit packing of tokenised documents into sequences of fixed length.

Sequences are filled by minimum bin slack: the longest piece left opens a
sequence, and a subset-sum over the lengths still available finds the combination
that fills the rest best. Only lengths matter, and there are no more of them than
a sequence has places. So the combinations are chosen on a histogram of all
pieces, each as often as the counts allow, and the pieces then take their places
in parallel by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.chunks import text_batches
from rookery.llm.word_tokens import word_tokenizer
from rookery.session import checkpoint_root

#: Ends every document.
END_ID = 1
#: Pieces that one task numbers, about.
_GROUP_ROWS = 100_000


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many pieces of which length fill ``room`` best; ``available`` lists
    lengths, longest first, with their counts. Bit s of a number stands for a
    reachable sum s."""
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for length, count in available:
        if length > room:
            continue
        left, take = min(count, room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << take * length & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


@dataclass(frozen=True)
class Layout:
    """Where the pieces of each length go, as runs of equal sequences. The arrays
    of a length hold, per run: its first piece's number, the copies in a sequence,
    the first sequence's id and the place of the first copy."""

    runs: dict[int, np.ndarray]
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        edges = np.append(np.flatnonzero(np.append(True, np.diff(length[order]) != 0)) if len(order) else 0, len(order))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = order[a:b]
            size = int(length[rows[0]])
            runs = self.runs[size]
            run = runs[np.searchsorted(runs[:, 0], number[rows], "right") - 1]
            within = number[rows] - run[:, 0]
            sequence[rows] = run[:, 2] + within // run[:, 1]
            offset[rows] = run[:, 3] + within % run[:, 1] * size
        return sequence, offset


def plan_layout(counts: dict[int, int], capacity: int) -> Layout:
    """Fill sequences from a histogram of piece lengths until no piece is left."""
    left, used = {k: counts[k] for k in sorted(counts, reverse=True)}, dict.fromkeys(counts, 0)
    runs: dict[int, list] = {k: [] for k in counts}
    sequences = 0
    while left:
        longest = next(iter(left))
        rest = [(k, n - (k == longest)) for k, n in left.items() if n > (k == longest)]
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for k, n in sorted(chosen.items(), reverse=True):
            runs[k].append((used[k], n, sequences, offset))
            offset += k * n
            used[k] += n * times
            left[k] -= n * times
            if not left[k]:
                del left[k]
        sequences += times
    return Layout({k: np.array(v, np.int64) for k, v in runs.items()}, sequences)


def cut_pieces(documents: DataFrame, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's ids and the end id,
    cut into pieces of ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1, 2 << 20):
            ids, bounds = encode(batch.column(1))
            rows = []
            for key, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], end_id).astype("<u4")
                rows += [(key, k, s, len(part := own[s : s + capacity]), zlib.crc32(part.tobytes())) for k, s in enumerate(range(0, len(own), capacity))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))], names)

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (id, piece, length and more) with sequence_id and offset.

    Pieces of equal length are numbered within groups of bounded size, and the
    groups' sizes tell where each group's numbers begin."""
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // _GROUP_ROWS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    total = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    layout = spark.sparkContext.broadcast(plan_layout(total, capacity))
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    numbered = pieces.withColumn("number", number).join(before, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before")).drop("part", "before")
    names = numbered.columns
    length_at, number_at = names.index("length"), names.index("number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = layout.value.place(batch.column(length_at).to_numpy(), batch.column(number_at).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInArrow(run, f"{kinds}, sequence_id long, offset long").drop("number")


def pack_documents(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: its document, number, start, length and the CRC-32 of its
    ids, with its sequence and place there. Only documents longer than a sequence
    are cut. Null and empty texts are the end id alone. Ids must be distinct integers."""
    checkpoint_root(documents.sparkSession)
    pieces = cut_pieces(documents, lambda texts: word_tokenizer(tokenizer_path).encode(texts), id_col, text_col, capacity, end_id).checkpoint()
    return place_pieces(pieces, capacity).select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
