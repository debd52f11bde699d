"""Token ids stored as wavelet matrices: compressed files that answer queries.

A wavelet matrix keeps one bit-plane per id bit, highest first; each plane is
ordered by a stable partition on the planes above it. With a count of ones
before every 512 bits (rank) it gives single tokens, counts of a token in a
range and the places where a token occurs, all without decoding the file.

``write_token_store`` writes documents in ascending id order. Each Spark
partition makes one Parquet file whose rows are blocks of about a million
tokens, so memory stays bounded however large a shard is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm.tokens import TextEncoder

STORE_SCHEMA = (
    "part int, block int, before long, n_tokens long, n_bits int, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "zeros array<bigint>, ranks binary, planes binary"
)


class WaveletMatrix:
    """Rank, select and access over a sequence of non-negative ids below 2**n_bits."""

    def __init__(self, n_tokens: int, zeros: Iterable[int], ranks: bytes, planes: bytes):
        self.n_tokens = n_tokens
        self.zeros = list(zeros)
        self.n_bits = len(self.zeros)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(self.n_bits, -1)
        self.planes = np.frombuffer(planes, "<u8").reshape(self.n_bits, -1, 8)

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> "WaveletMatrix":
        n_blocks = len(ids) // 512 + 1
        planes = np.zeros((n_bits, n_blocks * 64), np.uint8)
        ids = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        zeros = []
        for plane in range(n_bits):
            bits = (ids >> (n_bits - 1 - plane)) & 1 == 1
            packed = np.packbits(bits, bitorder="little")
            planes[plane, : len(packed)] = packed
            zeros.append(int(len(ids) - np.count_nonzero(bits)))
            ids = np.concatenate((ids[~bits], ids[bits]))
        ones = np.bitwise_count(planes.view("<u8")).reshape(n_bits, n_blocks, 8).sum(axis=2, dtype=np.int64)
        ranks = (np.cumsum(ones, axis=1) - ones).astype("<u4")
        return cls(len(ids), zeros, ranks.tobytes(), planes.tobytes())

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].reshape(-1).view(np.uint8), bitorder="little")[: self.n_tokens].view(bool)

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        rows = self.planes[plane][at >> 9]
        word = (at >> 6) & 7
        whole = np.where(np.arange(8) < word[:, None], np.bitwise_count(rows), 0).sum(axis=1, dtype=np.int64)
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ranks[plane][at >> 9] + whole + np.bitwise_count(rows[np.arange(len(at)), word] & below)

    def access(self, positions: Iterable[int]) -> np.ndarray:
        """Ids at the given positions."""
        at = np.asarray(positions, np.int64)
        out = np.zeros(len(at), np.int64)
        for plane in range(self.n_bits):
            ones = self._ones_before(plane, at)
            bit = self._ones_before(plane, at + 1) > ones
            out = out * 2 + bit
            at = np.where(bit, self.zeros[plane] + ones, at - ones)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        ends = np.array([start, end], np.int64)
        for plane in range(self.n_bits):
            ones = self._ones_before(plane, ends)
            ends = self.zeros[plane] + ones if token >> (self.n_bits - 1 - plane) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in positions start to end (exclusive)."""
        if token >> self.n_bits:
            return 0
        low, high = self._range(token, start, self.n_tokens if end is None else end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """Ascending positions of ``token``, found by select from the last plane upwards."""
        if token >> self.n_bits:
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, 0, self.n_tokens))
        for plane in reversed(range(self.n_bits)):
            bits = self._bits(plane)
            if token >> (self.n_bits - 1 - plane) & 1:
                at = np.flatnonzero(bits)[at - self.zeros[plane]]
            else:
                at = np.flatnonzero(~bits)[at]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the stable partitions from the last plane upwards."""
        ids = np.zeros(self.n_tokens, np.uint16 if self.n_bits <= 16 else np.uint32)
        for plane in reversed(range(self.n_bits)):
            bits, above = self._bits(plane), np.empty_like(ids)
            above[~bits] = ids[: self.zeros[plane]]
            above[bits] = ids[self.zeros[plane] :] | ids.dtype.type(1 << (self.n_bits - 1 - plane))
            ids = above
        return ids


def write_token_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_tokens: int = 1 << 20) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids to ``path``.

    Documents lie in ascending ``doc_id`` order, null ids first, rows of one id
    by the hash of their text. A null text counts as empty; ``end_id`` closes
    each document. Other columns are ignored.
    """

    shared = TextEncoder(tokenizer_json).share(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.load()
        n_bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def block() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), n_bits)
            lengths = [len(x) // 4 for x in ids]
            row = (part, number, before, matrix.n_tokens, n_bits, doc_ids, lengths, matrix.zeros, matrix.ranks.tobytes(), matrix.planes.tobytes())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary())
            names = [field.split()[0] for field in STORE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        size = 0
        for batch in batches:
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                ids.append(encoded + end)
                size += len(ids[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    number, before = number + 1, before + size
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(blocks, STORE_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    # One row per written file: small whatever the corpus holds.
    starts, total = {}, 0
    for part, size in sorted(store.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts[part], total = total, total + size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                matrix = WaveletMatrix(value["n_tokens"], value["zeros"], value["ranks"], value["planes"])
                lengths = np.array(value["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                data = matrix.decode().astype("<u4")
                # 64-bit offsets would be needed only beyond 2 GB of ids in a block.
                offsets = pa.array(np.concatenate(([0], ends)) * 4, pa.int32())
                ids = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)])
                first = starts[value["part"]] + value["before"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value["doc_ids"], pa.int64()), pa.array(first + ends - lengths), pa.array(lengths), ids],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """Occurrences of ``token`` in a store, by rank alone: no block is decoded."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(*v.values()).count(token) for v in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["n"])

    blocks = spark.read.parquet(path).select("n_tokens", "zeros", "ranks", "planes")
    return blocks.mapInArrow(counts, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
