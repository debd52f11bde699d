"""Texts scored by prediction by partial matching over bytes.

A byte is predicted from the longest context (up to ``ORDER`` bytes before it)
that training has seen; when the byte is new there, the model escapes to the
next shorter context and leaves out every byte it has already ruled out. An
escape is estimated by how many different bytes followed the context.

The context trie grows with the corpus and is never held in one place. Each
chunk of documents lists the byte strings it holds; counts are summed over all
chunks, the trie is split by the last two context bytes (all shorter contexts
of a byte string lie in the same part), and each chunk gets back the code
length of just the strings it asked for. Word counts for the unigram baseline
travel the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.session import checkpoint_dir

ORDER = 4
_KEYS = 256 ** (ORDER + 1)


def is_held_out(doc_id: int | None) -> bool:
    """Whether the crc32 of the id's digits ends in 0; documents without an id are held out too."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def word_keys(text: bytes) -> np.ndarray:
    """Negative 64-bit keys of the words and of the end, which is a token too."""
    words = text.split()
    words.append(b"")
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (codes | np.uint64(1 << 63)).view(np.int64)


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end (0), context and byte as one number; lengths per text, end included."""
    data = np.frombuffer(bytes(ORDER) + bytes(ORDER).join(texts) + b"\0", np.uint8).astype(np.int64)
    keys = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        keys = keys * 256 + data[k : k + len(keys)]
    lengths = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(lengths + ORDER - 1) - lengths - ORDER + 1
    wanted = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    return keys[wanted], lengths


def stored_chunks(docs: DataFrame, limit: int = 1 << 24, run: int = 16) -> DataFrame:
    """``doc_id``, ``text`` and ``chunk`` of documents read from files.

    A chunk holds runs of rows that lie next to each other in a file, about
    ``limit`` bytes of text. It follows from the files alone, never from how a
    scan is split. The places where chunks start are broadcast: one number for
    each ``limit`` bytes of the corpus.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    runs = docs.select(*place, size.alias("size")).groupBy("file", F.floor(F.col("row") / run).alias("run")).agg(F.sum("size").alias("size"))
    before = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / limit)
    first = runs.select("file", "run", number.alias("number")).groupBy("file", "number").agg((F.min("run") * run).alias("first"))
    starts = first.groupBy("file").agg(F.collect_list("first").alias("starts"))
    placed = docs.select("doc_id", "text", *place).join(F.broadcast(starts), "file")
    return placed.select("doc_id", "text", F.xxhash64("file", F.size(F.filter("starts", lambda s: s <= F.col("row")))).alias("chunk"))


def _slices(doc_ids: list, texts: list, limit: int = 2_000_000) -> Iterator[tuple[list, list[bytes]]]:
    ids, held, size = [], [], 0
    for doc_id, text in zip(doc_ids, texts):
        ids.append(doc_id)
        held.append(_folded(text))
        size += len(held[-1])
        if size >= limit:
            yield ids, held
            ids, held, size = [], [], 0
    if ids:
        yield ids, held


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` keys stand among the sorted ``keys``; all must be there."""
    at = np.searchsorted(keys, wanted)
    if len(wanted) and (not len(keys) or (keys[np.minimum(at, len(keys) - 1)] != wanted).any()):
        raise ValueError("a chunk lacks values for keys of its texts: its rows have changed since they were listed")
    return at


def chunk_keys(doc_ids: list, texts: list) -> tuple[np.ndarray, np.ndarray]:
    """All word and byte keys of some documents and how often training documents hold them."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for ids, held in _slices(doc_ids, texts):
        grams, lengths = byte_keys(held)
        words = [word_keys(t) for t in held]
        trains = np.array([not is_held_out(d) for d in ids])
        every = np.concatenate((grams, *words))
        times = np.concatenate((np.repeat(trains, lengths), np.repeat(trains, [len(w) for w in words])))
        more = _summed([every], [times])
        keys.append(more[0])
        counts.append(more[1])
        if len(keys) > 8:
            keys, counts = ([x] for x in _summed(keys, counts))
    return _summed(keys, counts)


class Level:
    """Counts of one context length: sorted keys, their contexts, totals and numbers of different bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        contexts, self.node = np.unique(keys // 256, return_inverse=True)
        self.total = np.bincount(self.node, counts, len(contexts))
        self.kinds = np.bincount(self.node, counts > 0, len(contexts))

    def shorter(self, size: int) -> "Level":
        return Level(*_summed([self.keys % size], [self.counts]))


def code_lengths(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each byte key, given training ``counts`` of all keys that end in the same two context bytes.

    ``pairs`` holds the counts of all byte pairs of the corpus, for the contexts of one byte and none.
    """
    levels = [Level(keys, counts)]
    for order in range(ORDER - 1, 1, -1):
        levels.append(levels[-1].shorter(256 ** (order + 1)))
    levels.append(Level(np.arange(65_536), pairs.reshape(-1)))
    levels.append(levels[-1].shorter(256))
    score = np.zeros(len(keys))
    open_ = np.ones(len(keys), bool)
    gone, gone_kinds = np.zeros(len(keys)), np.zeros(len(keys))
    for k, level in enumerate(levels):
        at = np.searchsorted(level.keys, keys % (256 ** (ORDER + 1 - k)))
        node = level.node[at]
        times = level.counts[at]
        new_kinds = level.kinds[node] - gone_kinds
        room = level.total[node] - gone + new_kinds
        hit, miss = open_ & (times > 0), open_ & (times == 0) & (room > 0)
        score[hit] += np.log10(times[hit] / room[hit])
        score[miss] += np.log10(new_kinds[miss] / room[miss])
        open_ &= times == 0
        gone_kinds = level.kinds[node]
        if k + 1 < len(levels):
            # What the next shorter context has counted for bytes that this one rules out.
            lower = levels[k + 1]
            below = lower.counts[np.searchsorted(lower.keys, level.keys % (256 ** (ORDER - k)))]
            gone = np.bincount(level.node, below * (level.counts > 0), len(level.total))[node]
    score[open_] -= np.log10(256 - gone_kinds[open_])
    return score


def score_documents(docs: DataFrame, chunk: str) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text`` and ``chunk``, a long that groups rows stored together).

    Training takes all documents but those held out (``is_held_out``). Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` (unigram words, smoothed by 0.1) and
    ``score``, the log10 probability of the lower-cased text's bytes and its
    end. A null text counts as empty. A chunk must fit a task's memory.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col(chunk).cast("long").alias("chunk"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for c, seen in held.items():
                keys, counts = _summed(*seen)
                for k in range(0, len(keys), 100_000):
                    part = keys[k : k + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), c)), pa.array(part), pa.array(counts[k : k + 100_000])], ["chunk", "key", "n"])

        for batch in batches:
            if len(held) > 1:  # the rows of the chunks before the last one have passed
                yield from summed()
                held.clear()
            for c in np.unique(batch.column("chunk").to_numpy()):
                part = batch.filter(pa.array(batch.column("chunk").to_numpy() == c))
                keys, counts = chunk_keys(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                seen = held.setdefault(int(c), ([], []))
                seen[0].append(keys)
                seen[1].append(counts)
                if len(seen[0]) > 8:
                    held[int(c)] = tuple([x] for x in _summed(*seen))
        yield from summed()

    lists = docs.mapInArrow(listed, "chunk long, key long, n long").checkpoint()
    totals = lists.groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    is_word = F.col("key") < 0
    tokens, kinds = totals.where(is_word & (F.col("n") > 0)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    pairs = np.zeros((256, 256), np.int64)
    for pair, n in totals.where(~is_word).groupBy(F.col("key") % 65_536).agg(F.sum("n")).collect():  # 65,536 rows at most
        pairs[pair // 256, pair % 256] = n

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())])).sort_by("key")
        keys, counts = table.column("key").to_numpy(), table.column("n").to_numpy()
        words = np.searchsorted(keys, 0)
        value = np.log10(counts + 0.1)
        if words < len(keys):
            value[words:] = code_lengths(keys[words:], counts[words:], pairs)
        for k in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[k : k + 100_000]), pa.array(value[k : k + 100_000])], ["key", "value"])

    part = F.when(is_word, F.col("key")).otherwise(F.floor(F.col("key") / 256) % 65_536)
    values = totals.repartition(part).mapInArrow(valued, "key long, value double")
    known = lists.select("chunk", "key").join(values, "key")
    unit = float(np.log10(tokens + 0.1 * (kinds + 1)))

    def scored(own: pa.Table, needed: pa.Table) -> pa.Table:
        needed = needed.sort_by("key")
        keys, values_ = needed.column("key").to_numpy(), needed.column("value").to_numpy()
        rows = []
        for ids, held in _slices(own.column("doc_id").to_pylist(), own.column("text").to_pylist()):
            grams, lengths = byte_keys(held)
            sums = np.add.reduceat(values_[_places(keys, grams)], np.cumsum(lengths) - lengths)
            for doc_id, text, score in zip(ids, held, sums):
                value = values_[_places(keys, word_keys(text))]
                n = len(value)
                rows.append((doc_id, is_held_out(doc_id), n, int((value > 0).sum()), tokens, float(value.sum()) - n * unit, float(score)))
        kinds_ = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds_)], names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(scored, schema)
