"""Nearest neighbours by counting collisions on single projections.

Each vector is projected on many random lines and every line keeps its vectors
sorted. A query opens a window around its own place on each line; vectors that
fall into enough windows are compared with the query exactly. The windows widen
step by step (virtual rehashing: no table is built anew) until enough
neighbours lie within the distance that the windows stand for.

Windows open in steps of 64 places. For each such place a line keeps the set of
vectors before it as bits, so a window is the difference of two sets, and the
windows of all lines are counted for 64 vectors at a time by adding bit columns.

Largest inner product becomes smallest distance by one more coordinate, which
gives all vectors the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.llm.blocks import dealt, pack, sweep

STEP = 64


def at_least(sets: Iterator[np.ndarray], threshold: int) -> np.ndarray:
    """Bits that are set in ``threshold`` or more of the ``sets``."""
    columns: list[list[np.ndarray]] = [[]]
    for bits in sets:
        columns[0].append(bits)
        k = 0
        while len(columns[k]) == 3:  # three bits of one weight make one of it and one of the next
            if k + 1 == len(columns):
                columns.append([])
            a, b, c = columns[k]
            odd = a ^ b
            columns[k] = [odd ^ c]
            columns[k + 1].append(a & b | c & odd)
            k += 1
    k = 0
    while k < len(columns):
        while len(columns[k]) > 1:
            a, b = columns[k].pop(), columns[k].pop()
            if k + 1 == len(columns):
                columns.append([])
            columns[k].append(a ^ b)
            columns[k + 1].append(a & b)
        k += 1
    if threshold >> len(columns):
        return np.zeros_like(columns[0][0])
    above, equal = np.uint64(0), ~np.uint64(0)
    for k in reversed(range(len(columns))):
        bits = columns[k][0] if columns[k] else np.uint64(0)
        if threshold >> k & 1:
            equal = equal & bits
        else:
            above, equal = above | equal & bits, equal & ~bits
    return above | equal


class WindowIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest: float, lines: int, width: float = 1.5, seed: int = 17):
        self.ids, self.vectors, self.lines, self.width = ids, vectors, lines, width
        self.largest = largest
        rest = np.sqrt(np.maximum(0.0, largest**2 - (vectors**2).sum(axis=1)))
        self.raised = np.column_stack((vectors, rest)).astype(np.float32) / largest
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines)).astype(np.float32)
        places = self.raised @ self.axes
        n = len(ids)
        self.words, self.stops = -(-n // 64), -(-n // STEP)
        self.sorted = np.sort(places, axis=0).T.copy()
        self.before = np.zeros((lines, self.stops + 1, self.words * 8), np.uint8)
        stop = np.arange(self.stops + 1)[:, None]
        for line, order in enumerate(np.argsort(places, axis=0).T):
            at = np.empty(n, np.int64)
            at[order] = np.arange(n) // STEP
            packed = np.packbits(stop > at, axis=1, bitorder="little")
            self.before[line, :, : packed.shape[1]] = packed
        self.before = self.before.view(np.uint64)
        # A vector at the windows' distance falls into a share p of them; the threshold lies 0.7 deviations below.
        p = math.erf(width / 2 / math.sqrt(2))
        self.threshold = max(1, math.ceil(lines * (p - 0.7 * math.sqrt(p * (1 - p) / lines))))

    def first_radius(self, count: int) -> float:
        """Distance within which a typical member has ``count`` neighbours."""
        some = self.raised[:: max(1, len(self.raised) // 24)]
        near = np.sort(some @ self.raised.T, axis=1)[:, -min(count + 1, len(self.raised))]
        return float(np.sqrt(np.maximum(1e-6, 2 - 2 * np.quantile(near, 0.7))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, enough: int, step: float = 1.1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, members and inner products: at least the ``enough`` nearest members of each query, but for itself."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        places = np.column_stack((queries / lengths[:, None], np.zeros(len(queries)))).astype(np.float32) @ self.axes
        open_, radius = np.arange(len(queries)), self.first_radius(enough)
        checked = np.zeros((len(queries), self.words), np.uint64)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        while len(open_):
            half = self.width * radius / 2
            low = np.stack([np.searchsorted(s, p - half) // STEP for s, p in zip(self.sorted, places[open_].T)])
            high = np.stack([-(-np.searchsorted(s, p + half, side="right") // STEP) for s, p in zip(self.sorted, places[open_].T)])
            near = at_least((b[h] ^ b[l] for b, l, h in zip(self.before, low, high)), self.threshold)
            fresh = near & ~checked[open_]
            checked[open_] |= near
            row, member = np.nonzero(np.unpackbits(fresh.view(np.uint8), axis=1, bitorder="little", count=len(self.ids)))
            query = open_[row]
            other = self.ids[member] != query_ids[query]
            query, member = query[other], member[other]
            # Summed row by row, so that equal vectors get equal products.
            parts = np.split(member, np.flatnonzero(np.diff(query)) + 1) if len(member) else []
            products = [np.einsum("ij,j->i", self.vectors[part], queries[k]) for part, k in zip(parts, dict.fromkeys(query.tolist()))]
            found = [np.concatenate((old, *new)) for old, new in zip(found, ([query], [member], products))]
            within = found[2] / (lengths[found[0]] * self.largest) >= 1 - radius**2 / 2
            settled = np.bincount(found[0][within], minlength=len(queries))[open_] >= enough
            whole = ((low == 0) & (high == self.stops)).all(axis=0)
            open_ = open_[~(settled | whole)]
            radius *= step
        return found[0], found[1], found[2]


def nearest_neighbours(
    vectors: DataFrame, is_query: str, count: int = 20, lines: int = 96, block_rows: int = 8192, query_rows: int = 512
) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) to each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``. Every row
    is indexed. Vectors that are null, zero, hold a null or non-finite
    component or have another length than most take no part; nor do rows
    without an id. Repeated rows are each a neighbour.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.select(F.col("vec_id").cast("long"), number.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(square).alias("top"))
    most = lengths.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, blocks, largest = most["n"], -(-most["rows"] // block_rows), math.sqrt(most["top"])
    usable = usable.where(F.size("vector") == size)
    kinds = {"vec_id": "<i8", "vector": "<f8"}
    asked = usable.where(is_query)
    groups = max(1, -(-asked.count() // query_rows))
    # Blocks are random parts, so few hold many more of a query's nearest than their share.
    share = count / blocks
    enough = min(count, math.ceil(share + 3 * math.sqrt(share)) + 1)

    def prepare(ids: np.ndarray, flat: np.ndarray) -> WindowIndex:
        return WindowIndex(ids, flat.reshape(-1, size), largest, lines)

    def answer(members: WindowIndex, query_ids: np.ndarray, flat: np.ndarray) -> Iterator[pa.RecordBatch]:
        queries = flat.reshape(-1, size)
        for k in range(0, len(queries), 64):
            query, member, scores = members.search(query_ids[k : k + 64], queries[k : k + 64], enough)
            order = np.lexsort((members.ids[member], -scores, query))
            starts = np.searchsorted(query[order], query[order])
            order = order[np.arange(len(order)) - starts < count]
            columns = (query_ids[k : k + 64][query[order]], members.ids[member[order]], scores[order])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    members, queries = pack(usable, dealt("vec_id", blocks, 1), kinds), pack(asked, dealt("vec_id", groups, 2), kinds)
    found = sweep(members, queries, blocks, (kinds, kinds), prepare, answer, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
