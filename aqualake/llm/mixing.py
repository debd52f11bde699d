"""Mix sources to target weights with whole blocks of words.

Each source's documents stand in a seeded order and are read as one stream of
words, cut into equal blocks. The Sainte-Lague method gives every block of the
mix to the source with the highest quotient target / (2 * blocks so far + 1),
shard by shard, so each shard holds the sources in their target ratio. A source
that gets more blocks than it has starts again from its first document.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.llm.common import WORD_PATTERN
from aqualake.session import checkpoint_dir


def apportion(weights: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague allocation of ``seats``; equal quotients go to the earlier entry."""
    total = sum(weights)
    if total <= 0 or seats <= 0:
        return [0] * len(weights)
    held = [int(w * seats / total + 0.5) for w in weights]
    step = 1 if sum(held) < seats else -1
    # Rounding misses the number of seats by a few; the next or last quotients settle those.
    value = lambda k: (-step * weights[k] / (2 * held[k] + step), step * k)
    heap = [(*value(k), k) for k in range(len(weights)) if step > 0 or held[k]]
    heapq.heapify(heap)
    for _ in range(abs(seats - sum(held))):
        k = heapq.heappop(heap)[-1]
        held[k] += step
        if step > 0 or held[k]:
            heapq.heappush(heap, (*value(k), k))
    return held


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, no part above ``most`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] >= most * sizes[k]}
        for k in full or open_:
            targets[k] = float(most * sizes[k]) if full else unit * weights[k]
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shards: int = 16,
    seed: int = 11,
    bucket_docs: int = 20_000,
) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The mix holds ``share`` times all words, a source at most ``most`` times its
    own. Returns ``doc_id``, ``row_key``, ``size``, ``source_size``,
    ``target``, ``taken`` (words taken, repeats counted) and ``first_shard``
    (where the document first appears; null if it doesn't). A null or empty
    text has size 0. The same rows and seed always give the same mix.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    slim = docs.select(
        "doc_id",
        "source",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _row_key().alias("row_key"),
    ).withColumns({"size": F.coalesce("size", F.lit(0).cast("long")), "at": F.xxhash64(F.lit(seed), "row_key")})
    slim = slim.checkpoint()
    found = slim.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()  # one row per source
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    targets = share_out(sizes, [weights[k % len(weights)] for k in range(len(found))], share * sum(sizes), most)
    blocks = round(sum(targets) / block_words)
    # Quotas of the first 1, 2, ... shards: each shard's own quota is the step to the next.
    upto = [apportion(targets, blocks * (s + 1) // shards) for s in range(shards)]
    rows = [
        (r[0], sizes[k], targets[k], min(upto[-1][k] * block_words, int(most * sizes[k])), [q[k] for q in upto])
        for k, r in enumerate(found)
    ]
    plan = spark.createDataFrame(rows, "name string, source_size long, target double, words long, upto array<bigint>")

    # Running totals in two steps, so that a source with a third of all rows is spread over many tasks.
    buckets = max(1, -(-sum(r[2] for r in found) // bucket_docs))
    slim = slim.withColumn("bucket", F.pmod(F.shiftright("at", 20), F.lit(buckets)))
    before = Window.partitionBy("name").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slim.groupBy(F.col("source").alias("name"), F.col("bucket").alias("b"))
        .agg(F.sum("size").alias("n"))
        .select("name", "b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    offsets = offsets.join(plan.withColumnRenamed("name", "planned"), F.col("name").eqNullSafe(F.col("planned"))).drop("planned")
    within = Window.partitionBy("source", "bucket").orderBy("at", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = slim.withColumn("upto_here", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("b"))
    )
    start = F.col("offset") + F.col("upto_here") - F.col("size")
    size, whole = F.col("size"), F.greatest("source_size", F.lit(1))
    rest = F.least(F.greatest(F.col("words") % whole - start, F.lit(0)), size)
    taken = (size * F.floor(F.col("words") / whole) + rest).cast("long")
    shard = F.size(F.filter("upto", lambda q: q * block_words <= start))
    return placed.select(
        "doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"), F.when(taken > 0, shard).alias("first_shard")
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.xxhash64("text"), "source")


def take_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it, with all columns of ``docs``.

    Texts stay whole: one that the mix takes in part, at most one per source, is
    taken once more if that is half of it or more. Rows that repeat a document
    are taken as often as the mix says for each. Documents without words are
    left out, as the mix takes no words from them.
    """
    # Repeated rows are told apart by their number among themselves.
    number = lambda order: F.row_number().over(Window.partitionBy("row_key").orderBy(order))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = mix.where("taken > 0").select("row_key", times.alias("times"), number(F.desc("taken")).alias("copy")).where("times > 0")
    # Each document travels as one value, so that its columns can have any names.
    keyed = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key"))
    rows = keyed.withColumn("copy", number(F.lit(0))).join(chosen, ["row_key", "copy"])
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
