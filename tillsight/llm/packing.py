"""Pack tokenised documents into fixed windows by concatenating and cutting.

All documents are laid end to end in one stream of token ids, each closed by an
end-of-text id, and the stream is cut every ``window`` tokens.  No window has
padding except the last.

First pass: each task tokenises its documents, notes where each begins within
the task's own stretch, and stores ids and positions.  The stretches' totals,
one number per task, are summed up to give every stretch its place in the whole
stream.  Second pass: each task cuts its documents at the window boundaries,
without any shuffle.  A document that crosses a boundary gives one piece for
each window, also where a window is shared by two tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import slices, written
from tillsight.llm.tokens import ChunkTokenizer

TOKENS = "part int, place bigint, doc_id bigint, n_tokens bigint, ids binary"
PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Token ids of each document and its place in its task's stretch of the stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = ChunkTokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [tokenizer.encode(text or "") + end for text in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(places), batch.column(0),
                 pa.array(counts), pa.array(ids, pa.binary())],
                ["part", "place", "doc_id", "n_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, TOKENS)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the token stream of ``docs`` (doc_id, text) into windows.

    Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` within the document's ids, ``doc_tokens`` (all its ids with the
    closing one), ``sequence_id`` and ``offset`` of the piece in its window, and
    ``ids`` as little-endian unsigned 32-bit numbers.  Null and empty texts are
    a closing id only.  Repeated rows and null doc_ids are packed like others.
    """
    tokens = written(tokenised(docs, tokenizer_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass, so never large beside the tokens themselves.
    parts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            begin, count = (batch.column(i).to_numpy() for i in (0, 2))
            first, last = begin // window, (begin + count - 1) // window
            pieces = last - first + 1
            doc = np.repeat(np.arange(len(begin)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[doc]
            start = np.maximum(sequence * window, begin[doc])
            stop = np.minimum((sequence + 1) * window, (begin + count)[doc])
            ids, inside = batch.column(3).to_pylist(), start - begin[doc]
            parts_of_ids = [ids[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), inside.tolist(), (stop - begin[doc]).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(doc)), pa.array(inside), pa.array(stop - start), pa.array(count[doc]),
                 pa.array(sequence), pa.array(start - sequence * window), pa.array(parts_of_ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    placed = tokens.join(F.broadcast(parts), "part")
    return placed.select((F.col("base") + F.col("place")).alias("begin"), "doc_id", "n_tokens", "ids").mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole windows for a trainer: ``sequence_id, ids`` with the pieces joined in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    hexed = F.array_join(F.transform(ordered, lambda p: F.hex(p["ids"])), "")
    return pieces.groupBy("sequence_id").agg(F.unhex(hexed).alias("ids"))
