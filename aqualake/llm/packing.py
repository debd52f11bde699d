"""Sequences without padding: documents split into power-of-two pieces.

A document of n tokens gives n // longest pieces of the longest length and one
piece for each binary digit of the rest. Every piece is a sequence of its own,
so no sequence holds two documents and none is padded; training draws each
batch from the pieces of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.tokens import TextEncoder


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces in order, each a power of two up to ``longest``."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 1024, **memory: int) -> DataFrame:
    """One row per piece of every document in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the closing ``end_id``), ``sequence_id`` and ``offset`` (always 0: a piece
    fills its sequence). A null or empty text gives one piece, the end id.
    Rows that repeat a document are packed again; other columns are ignored.
    ``memory`` are the limits of :class:`TextEncoder`, for jobs with less of it.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"

    shared = TextEncoder(tokenizer_json, **memory).share(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(text.as_py() for text in batch.column("text"))):
                ids += end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
                held += len(ids)
                if held >= 1 << 24:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces with one folder per length, from which batches of equal sequences are read."""
    pieces.write.partitionBy("length").parquet(path)
