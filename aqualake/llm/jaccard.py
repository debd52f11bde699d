"""Exact Jaccard join of texts as a metric-space join around pivots.

The Jaccard distance is a metric, so pivots cut the space into Voronoi regions,
and the triangle inequality tells which texts near a border must also be seen
by the neighbouring region. Unrelated texts all lie at distance one from each
other, though, and no document pivot tells them apart. The first cut therefore
uses the shingles themselves as pivots: a text is near to the shingles it
holds, and two linked texts always share one of the first few in any fixed
order (``prefix_length``). Each shingle's region takes the smallest member as
document pivot, regions with the same pivot are one cell, and inside the cells
``cell_groups`` runs the recursive join around document pivots.

Before that, two bounds drop cell members that cannot have a partner, and lose
nothing. Linked sets are close in size, so a region falls into runs of similar
sizes. And the parity sketches of two sets, about one bit per shingle, differ in
at most as many bits as the sets differ in shingles. A group of texts with close
sketches that several cells hold is joined once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.operators.graph import bipartite_components
from aqualake.session import checkpoint_dir

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(codes.tobytes(), seed=len(words))], np.uint64)
    mixed = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[0] + codes[k : k + len(mixed)] * _MIX[1 + k % 4]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[2]
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def set_key(shingles: np.ndarray) -> int:
    """63-bit key of a shingle set: ten bits for its size on a log scale, then a hash, so that keys sort by size."""
    size_class = min(1023, int(64 * math.log(max(1, len(shingles)))))
    return size_class << 53 | xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 11


def least_overlap(size_a, size_b, percent: int):
    """Fewest common shingles of two linked sets: 100 * common >= percent * union."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def prefix_length(size: int, percent: int) -> int:
    """So many first shingles of a set, in any fixed order, hold one that each linked set has among its own first."""
    return size - -(-percent * size // 100) + 1 if size else 0


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of 512 or more places, whether an odd number of shingles falls there; at least one place a shingle."""
    places = max(512, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 512
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & (places - 1), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def common_shingles(docs: DataFrame, width: int, sample_docs: int = 12_000, least: int = 6) -> np.ndarray:
    """Shingles in ``least`` or more of about ``sample_docs`` documents, sorted.

    They come last in the order of shingles, so that passages many texts share
    seldom make a region. The sample bounds the list; the join is exact with
    any list.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [shingle_set(t, width) for batch in batches for t in batch.column("text").to_pylist()]
        found, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found[times >= least].view(np.int64))], ["s"])

    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = docs.select("text").distinct() if share == 1.0 else docs.select("text").sample(share, seed=3)
    rows = sample.coalesce(1).mapInArrow(count, "s long").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``node`` (key of the set), ``size``, ``sketch`` and ``prefix`` (first shingles)."""
    common = common_shingles(docs, width)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                s = shingle_set(text, width)
                late = np.isin(s, common, assume_unique=True)
                prefix = np.concatenate((s[~late], s[late]))[: prefix_length(len(s), percent)]
                rows.append((set_key(s), len(s), parity_sketch(s), prefix.view(np.int64)))
            node, size, bits, prefix = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(bits, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "node", "size", "sketch", "prefix"])

    schema = "doc_id long, node long, size long, sketch binary, prefix array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _cells(sketches: DataFrame, percent: int, block: int) -> DataFrame:
    """Members of the document pivots' cells; a cell above ``block`` members is dealt out as pairs of blocks."""
    postings = sketches.select("node", F.explode("prefix").alias("shingle"))
    by_size = Window.partitionBy("shingle").orderBy("node")
    size_class = lambda node: F.shiftright(node, 53)
    reach = int(-64 * math.log(percent / 100) + 1e-9) + 1  # linked sets are at most so many size classes apart
    apart = lambda low, high: F.coalesce(size_class(high) - size_class(low) > reach, F.lit(True))
    runs = postings.select(
        "shingle",
        "node",
        apart(F.lag("node").over(by_size), F.col("node")).alias("opens"),
        apart(F.col("node"), F.lead("node").over(by_size)).alias("closes"),
    )
    pivot = F.last(F.when(F.col("opens"), F.col("node")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    shared = runs.select("node", pivot.alias("pivot"), "opens", "closes").where("not (opens and closes)")
    members = shared.select("pivot", "node").distinct().checkpoint()
    sizes = members.groupBy("pivot").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sizes = sizes.select("pivot", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(sizes, "pivot").select("pivot", "node", own.alias("own"), other.alias("other"))
    return dealt.select("node", F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))


def close_groups(sizes: np.ndarray, sketches: Sequence[bytes], percent: int) -> np.ndarray:
    """A group number per cell member: those that may be linked, by size and sketch, share one, directly or through others."""
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    widths = np.array([len(sketches[k]) for k in order])
    ends = np.searchsorted(sizes, 100 * sizes // percent, side="right")
    group = np.arange(len(order))
    stack = lambda low, high: np.frombuffer(b"".join(sketches[k] for k in order[low:high]), np.uint64).reshape(high - low, -1)
    for width in np.unique(widths):
        # Linked sets differ too little in size for more than one doubling of the sketch; its halves fold into one.
        low, high, top = np.searchsorted(widths, (width, width + 1, 2 * width + 1))
        bits = stack(low, high)
        if top > high:
            halves = stack(high, top)
            bits = np.concatenate((bits, halves[:, : width // 8] ^ halves[:, width // 8 :]))
        for k in range(low, high):
            rest = slice(k + 1, ends[k])
            if ends[k] > k + 1:
                differ = np.bitwise_count(bits[k + 1 - low : ends[k] - low] ^ bits[k - low]).sum(axis=1, dtype=np.int64)
                near = differ <= sizes[k] + sizes[rest] - 2 * least_overlap(sizes[k], sizes[rest], percent)
                joined = group[rest][near]
                if (joined != group[k]).any():
                    group[np.isin(group, np.append(joined, group[k]))] = group[k]
    out = np.empty(len(order), np.int64)
    out[order] = group
    return out


def cell_groups(sets: Sequence[np.ndarray], percent: int, leaf: int = 48, pivots: int = 6) -> np.ndarray:
    """For each set the smallest index it is linked to, directly or through others.

    Cells above ``leaf`` members are cut into Voronoi regions around document
    pivots. With linked texts at most r apart, a text also belongs to each
    region whose pivot is no more than 2 r further than its nearest one.
    Regions are joined the same way; one that no longer shrinks is compared
    pair by pair.
    """
    flat, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(len(flat), bool)
    root = np.arange(len(sets))
    radius = 1 - percent / 100

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    def overlaps(k: int, others: np.ndarray) -> np.ndarray:
        mark[inverse[starts[k] : starts[k + 1]]] = True
        common = np.array([np.count_nonzero(mark[inverse[starts[j] : starts[j + 1]]]) for j in others])
        mark[inverse[starts[k] : starts[k + 1]]] = False
        return common

    open_ = [(np.argsort(sizes, kind="stable"), True)]
    while open_:
        cell, divide = open_.pop()
        if divide and len(cell) > leaf:
            chosen = cell[np.linspace(0, len(cell) - 1, pivots).astype(int)]
            common = np.stack([overlaps(p, cell) for p in chosen])
            distance = 1 - common / (sizes[chosen][:, None] + sizes[cell] - common)
            window = distance - distance.min(axis=0) <= 2 * radius + 1e-9
            home = distance.argmin(axis=0)
            for k in range(pivots):
                if (home == k).any():
                    part = cell[window[k]]
                    open_.append((part, len(part) <= 0.8 * len(cell)))
            if all(len(part) == len(cell) for part, _ in open_[-int(len(np.unique(home))) :]):
                del open_[-int(len(np.unique(home))) + 1 :]  # every region is the whole cell: once is enough
            continue
        for i, k in enumerate(cell):
            rest = cell[i + 1 :]
            rest = rest[: np.searchsorted(sizes[rest], 100 * sizes[k] // percent, side="right")]
            mine = top(k)
            rest = rest[[top(j) != mine for j in rest]] if len(rest) else rest
            if len(rest):
                for j in rest[overlaps(k, rest) >= least_overlap(sizes[k], sizes[rest], percent)]:
                    a, b = sorted((top(k), top(j)))
                    root[b] = a
    return np.array([top(k) for k in range(len(sets))])


def linked_components(
    docs: DataFrame, width: int = 4, percent: int = 85, block: int = 2048, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of ``width``-word shingles overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included. Texts without words,
    null ones too, are linked to nothing. Rows that repeat a ``doc_id`` are
    judged by their own text. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    sketches = _sketches(docs, width, percent).checkpoint()
    nodes = sketches.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            groups = close_groups(cell.column("size").to_numpy(), cell.column("sketch").to_pylist(), percent)
            node, doc_id = cell.column("node").to_numpy(), cell.column("doc_id").to_numpy()
            order = np.lexsort((node, groups))
            for part in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
                if len(part) > 1:
                    # Named by its members: the same group found in another cell is the same rows.
                    name = np.uint64(xxhash.xxh3_64_intdigest(node[part].tobytes())).astype(np.int64)
                    columns = [pa.array(np.full(len(part), name)), pa.array(node[part]), pa.array(doc_id[part])]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", "node", "doc_id"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches):
            sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            if len(sets) > 1:
                roots = cell_groups(sets, percent)
                several = np.bincount(roots, minlength=len(sets))[roots] > 1
                node = cell.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node[several]), pa.array(node[roots][several])], ["node", "root"])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_node", "shingles"])

    members = _cells(sketches.where("size > 0"), percent, block).join(nodes, "node")
    members = members.repartition("cell").sortWithinPartitions("cell").select("cell", "node", "doc_id", "size", "sketch")
    hopes = members.mapInArrow(hopeful, "cell long, node long, doc_id long").distinct().checkpoint()
    wanted = hopes.select(F.col("doc_id").alias("_wanted")).distinct()
    if wanted.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)  # spares the texts a shuffle; longer lists take the ordinary join
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")
    sets = texts.select("text").mapInArrow(sets_of, "set_node long, shingles binary").dropDuplicates(["set_node"])
    full = hopes.join(sets, F.col("node") == F.col("set_node")).select("cell", "node", "shingles")
    links = full.repartition("cell").sortWithinPartitions("cell").mapInArrow(grouped, "node long, root long")
    labels = bipartite_components(links, "node", "root").withColumnRenamed("node", "_node")
    placed = sketches.join(labels, F.col("node") == F.col("_node"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("_component")
    )
    least = placed.where("n_shingles > 0").groupBy(F.col("_component").alias("_c")).agg(F.min("doc_id").alias("_least"))
    linked = placed.join(least, (F.col("_component") == F.col("_c")) & (F.col("n_shingles") > 0), "left")
    return linked.select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell``, one table per cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if held and held[-1].column("cell")[0].as_py() != cells[low]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
