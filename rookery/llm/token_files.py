"""Token counts of documents in flat token files that have no index.

A token file is a row of 16- or 32-bit ids in which an end id follows every
document. Counting reads it in blocks: each block's end ids are found at once, and a
prefix scan over the blocks tells how many documents came before and where the
document that a border cuts began."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.chunks import text_batches
from rookery.llm.storage import FileSink, list_files, opened
from rookery.llm.word_tokens import word_tokenizer
from rookery.session import work_path


def write_token_files(documents: DataFrame, folder: str, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], end_id: int, id_col: str = "doc_id", text_col: str = "text", dtype: str = "<u2") -> DataFrame:
    """Write a token file per task below ``folder``; returns (file, document, id),
    the place of every document in its file. Null texts are empty documents."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, done = None, 0
        name = f"part-{TaskContext.get().partitionId():05d}.tokens"
        for batch in text_batches(batches, 1):
            sink = sink or FileSink(folder, name)
            ids, bounds = encode(batch.column(1))
            if (ids == end_id).any():
                raise ValueError(f"a text holds the end id {end_id}")
            sink.write(np.insert(ids, bounds[1:], end_id).astype(dtype).tobytes())
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([name] * n, pa.string()), pa.array(done + np.arange(n)), batch.column(0)], ["file", "document", "id"])
            done += n
        if sink:
            sink.finish()

    return documents.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(write, "file string, document long, id long").checkpoint()


def count_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_bytes: int = 8 << 20) -> DataFrame:
    """(file, document, start, n_tokens) for every document that an end id closes;
    ``document`` counts from 0 in each file, and the end id isn't counted."""
    width = np.dtype(dtype).itemsize
    block_bytes -= block_bytes % width
    files = list_files(spark, folder).where("size > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_bytes).cast("long"))).alias("begin"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = opened(path)
                with system.open_input_file(inner) as file:
                    data = file.read_at(block_bytes, begin)
                ends = np.flatnonzero(np.frombuffer(data, dtype, len(data) // width) == end_id) + begin // width
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([begin]), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["path", "begin", "ends"])

    found = blocks.repartition(max(1, min(blocks.count(), 10_000))).mapInArrow(scan, "path string, begin long, ends array<long>").checkpoint()
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("path", "begin", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "path", "begin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("edge")
    )
    each = found.join(stitched, ["path", "begin"]).select("path", "before", "edge", "ends", F.posexplode("ends").alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("edge")).otherwise(F.col("ends")[F.col("at") - 1]) + 1
    return each.select(F.regexp_extract("path", "[^/]+$", 0).alias("file"), (F.col("before") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))


def document_token_counts(documents: DataFrame, tokenizer_path: str, end_id: int = 49407) -> DataFrame:
    """Write all documents to token files in the shared folder, count their tokens
    there, and return (doc_id, n_tokens, file, start)."""
    folder = work_path(documents.sparkSession, "tokens")

    # A text that spells the end token must not end its document.
    encode = lambda texts: word_tokenizer(tokenizer_path, special_as_text=True).encode(texts)
    places = write_token_files(documents, folder, encode, end_id)
    return places.join(count_tokens(documents.sparkSession, folder, end_id), ["file", "document"]).select(F.col("id").alias("doc_id"), "n_tokens", "file", "start")
