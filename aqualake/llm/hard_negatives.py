"""Hard negatives by exact integer products, several candidates to one number.

Components are whole numbers. Raised by a bias so that none is negative, the
components of several candidates stand in separate fields of one wide integer.
One multiplication per anchor component then adds to all fields at once, and as
no field overflows into the next, unpacking gives each candidate's exact
product with the anchor.

An anchor's positives are its best rows of the same label. A hard negative has
another label and a score within a given share of the positive's: high enough
to be hard, low enough not to be a missed positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.llm.blocks import dealt, pack, sweep
from aqualake.session import checkpoint_dir

#: Whole numbers up to this many bits are exact in double precision, for which fast matrix products exist.
WIDE_BITS = 53


class PackedMembers:
    """Vectors of whole numbers from ``low`` to ``high``, packed side by side for products with many anchors."""

    def __init__(self, vectors: np.ndarray, low: int, high: int):
        n, size = vectors.shape
        self.vectors, self.n, self.low = vectors, n, low
        self.field = (size * (high - low) ** 2).bit_length()
        self.fields = WIDE_BITS // max(1, self.field)
        if self.fields > 1:
            raised = np.zeros((-(-n // self.fields) * self.fields, size), np.int64)
            raised[:n] = vectors - low
            self.sums = raised[:n].sum(axis=1)
            shifts = self.field * np.arange(self.fields)
            self.packed = (raised.reshape(-1, self.fields, size) << shifts[:, None]).sum(axis=1).astype(np.float64)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, one row per anchor and one column per member."""
        if self.fields < 2:  # numbers too large to share a wide integer
            return anchors @ self.vectors.T
        raised = anchors - self.low
        wide = (raised.astype(np.float64) @ self.packed.T).astype(np.int64)
        fields = [wide >> self.field * k & (1 << self.field) - 1 for k in range(self.fields)]
        scores = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : self.n]
        # Undo the bias: (a - low)(c - low) summed over components.
        scores += self.low * (self.sums + raised.sum(axis=1)[:, None]) + anchors.shape[1] * self.low**2
        return scores


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, best first, ties by smaller id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def _rows(parts: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    block_rows: int = 8192,
    anchor_rows: int = 512,
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) where ``is_anchor`` holds.

    Components become floor(``scale`` * x); a score is the integer inner
    product with the anchor, ties go to the smaller ``vec_id``. For each anchor
    and each of its first ``positives`` other rows of the same label, returns
    the first ``negatives`` rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive without such rows is left out.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if their vector has another length than most. Of
    rows that share an id, the smallest by label and vector counts. Labels are
    whole numbers. Scores beyond 62 bits are an error. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    lengths = usable.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")
    )
    most = lengths.orderBy(F.desc("rows"), "size").first()
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if most is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    size, low, high = most["size"], most["low"], most["high"]
    if (size * max(abs(low), abs(high)) ** 2).bit_length() > 62:
        raise ValueError(f"components from {low} to {high} give scores beyond 62 bits")
    usable = usable.where(F.size("vector") == size)
    blocks = -(-most["rows"] // block_rows)
    member_kinds = {"vec_id": "<i8", "label": "<i8", "vector": "<i8"}
    members = pack(usable, dealt("vec_id", blocks, 1), member_kinds).checkpoint()
    anchors = usable.where(is_anchor)
    groups = max(1, -(-anchors.count() // anchor_rows))

    def prepare(ids: np.ndarray, labels: np.ndarray, flat: np.ndarray) -> tuple:
        return ids, labels, PackedMembers(flat.reshape(-1, size), low, high)

    def best_positives(block: tuple, anchor_ids: np.ndarray, anchor_labels: np.ndarray, flat: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, labels, packed = block
        found = []
        for anchor_id, label, scores in zip(anchor_ids, anchor_labels, packed.products(flat.reshape(-1, size))):
            same = np.flatnonzero((labels == label) & (ids != anchor_id))
            best = same[_best(scores[same], ids[same], positives)]
            found.append((np.full(len(best), anchor_id), ids[best], scores[best]))
        yield from _rows(found, names[:3])

    first = sweep(
        members, pack(anchors, dealt("vec_id", groups, 2), member_kinds), blocks, (member_kinds, member_kinds), prepare, best_positives,
        "anchor_id long, positive_id long, positive_score long",
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    # A list of equal length for each anchor: places without a positive hold a score that no negative can match.
    held = first.groupBy("anchor_id").agg(*[F.max(F.when(F.col("place") == k + 1, F.struct("positive_id", "positive_score"))).alias(f"p{k}") for k in range(positives)])
    part = lambda name, other: F.array(*[F.coalesce(F.col(f"p{k}")[name], F.lit(other).cast("long")) for k in range(positives)]).alias(name)
    paired = anchors.join(held.select("anchor_id", part("positive_id", 0), part("positive_score", -1)), F.col("vec_id") == F.col("anchor_id"))
    anchor_kinds = member_kinds | {"positive_id": "<i8", "positive_score": "<i8"}

    def best_negatives(block: tuple, anchor_ids, anchor_labels, flat, positive_ids, positive_scores) -> Iterator[pa.RecordBatch]:
        ids, labels, packed = block
        found = []
        pairs = zip(positive_ids.reshape(-1, positives), positive_scores.reshape(-1, positives))
        for anchor_id, label, scores, (near, bests) in zip(anchor_ids, anchor_labels, packed.products(flat.reshape(-1, size)), pairs):
            least, top = -(-least_percent * bests // 100), most_percent * bests // 100
            open_ = np.flatnonzero((scores >= least[bests >= 0].min()) & (scores <= top.max()) & (labels != label)) if bests.max() >= 0 else []
            if len(open_):
                open_ = open_[np.lexsort((ids[open_], -scores[open_]))]
                starts = np.searchsorted(-scores[open_], -top)
                ends = np.minimum(starts + negatives, np.searchsorted(-scores[open_], -least, side="right"))
                for k in np.flatnonzero((bests >= 0) & (ends > starts)):
                    rows = open_[starts[k] : ends[k]]
                    same = lambda value: np.full(len(rows), value)
                    found.append((same(anchor_id), same(near[k]), same(bests[k]), ids[rows], scores[rows]))
        yield from _rows(found, names)

    hard = sweep(
        members, pack(paired, dealt("vec_id", groups, 2), anchor_kinds), blocks, (member_kinds, anchor_kinds), prepare, best_negatives,
        ", ".join(f"{name} long" for name in names),
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
