"""Tokens of two tokenizers aligned by the bytes they cover.

Works on Arrow arrays of many documents at once. Token lists are flattened with
the index of their document, byte lengths become ends by a cumulative sum within
each document, and the ends of both sides meet in a hash join on (document,
end). In the joined order every cut closes one stretch that belongs to a single
token of either side: that is a link. Cuts that both sides share close a group.

How often an id pair is linked is counted in each chunk and summed over all
chunks; each chunk then gets back the totals of just the pairs it holds. What is
stored in between has one row per document: Parquet buffers rows by the hundred
or thousand, so rows must not be as large as chunks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aqualake.llm.common import new_folder
from aqualake.llm.tokens import TextEncoder

CHUNK_SCHEMA = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
    "pairs array<bigint>, times array<bigint>"
)


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level token: printable Latin-1 characters stand for themselves, the rest for U+0100 onwards."""
    return bytes(_BYTE_OF[c] for c in token)


_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PLAIN} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: U+2581 is a space, <0xHH> a byte."""
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode("utf-8")


class TwoTokenizers:
    """Encodes texts with both tokenizers; broadcast one, so that each Python worker loads them once."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.byte_level, self.model = TextEncoder(tokenizer_json, max_pieces=200_000, batch_chars=1_000_000), model
        self.pieces: SentencePieceProcessor | None = None

    def load(self) -> "TwoTokenizers":
        if self.pieces is None:
            self.byte_level.load()
            self.pieces = SentencePieceProcessor(model_proto=self.model)
            vocab = self.byte_level.tokenizer.get_vocab()
            spelled = [b""] * (max(vocab.values()) + 1)
            for token, k in vocab.items():
                spelled[k] = byte_level_bytes(token)
            names = [piece_bytes(self.pieces.id_to_piece(k)) for k in range(self.pieces.get_piece_size())]
            self.spelled = pa.array(spelled, pa.binary()), pa.array(names, pa.binary())
        return self

    def encode(self, texts: Sequence[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a space and each text; the piece model adds the space itself."""
        first = list(self.byte_level.encode([" " + t for t in texts]))
        second = self.pieces.encode(list(texts), num_threads=1)
        lists = lambda lengths, ids: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(ids, pa.int64()))
        ids = np.fromiter(chain.from_iterable(second), np.int64, sum(map(len, second)))
        return lists([len(x) // 4 for x in first], np.frombuffer(b"".join(first), "<u4")), lists([len(x) for x in second], ids)


def _sorted(table: pa.Table, by: str) -> pa.Table:
    """Rows in order, without Arrow's own threads: a task has one core, and threads can hang in forked workers."""
    return table.take(pc.sort_indices(table[by])).combine_chunks()


def _ends(lists: pa.ListArray, spelled: pa.Array, name: str) -> pa.Table:
    """One row per token: its id under ``name`` and its place, the document and the byte where it ends there."""
    ids, doc = pc.list_flatten(lists), pc.cast(pc.list_parent_indices(lists), pa.int64())
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(spelled.take(ids)), pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), ends]).take(lists.offsets[:-1] if lists.offset == 0 else pc.subtract(lists.offsets[:-1], lists.offsets[0]))
    return pa.table({"place": pc.bit_wise_or(pc.shift_left(doc, 32), pc.subtract(ends, before.take(doc))), name: ids})


def _groups(joined: pa.Table, shared: pa.Array, n_docs: int) -> pa.Array:
    """Each document's groups as text: ids of both sides, ``a1,a2|b1;a3|b2,b3``."""
    doc = pc.shift_right(joined["place"].combine_chunks(), 32)
    closed = pc.cumulative_sum(pc.cast(shared, pa.int64()))
    group = pc.subtract(closed, pc.cast(shared, pa.int64()))  # groups closed before this row
    closes_doc = np.append(np.diff(doc.to_numpy()) != 0, True)[: len(doc)]
    parts = []
    for side, name, mark in ((0, "a", "|"), (1, "b", ";")):
        ids = joined[name].combine_chunks()
        after = pc.if_else(shared, mark, ",")
        if side:
            after = pc.if_else(pa.array(closes_doc), "", after)
        held = pc.is_valid(ids)
        spelled = pc.binary_join_element_wise(pc.cast(ids, pa.string()), after, "")
        parts.append((pc.add(pc.multiply(group, 2), side).filter(held), spelled.filter(held), doc.filter(held)))
    order, spelled, doc = (pa.concat_arrays(p) for p in zip(*parts))
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc.to_numpy(), minlength=n_docs))))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spelled.take(pc.sort_indices(order))), "")


def align(tokenizers: TwoTokenizers, texts: Sequence[str | None], keep_groups: bool) -> tuple[pa.Table, pa.Array]:
    """Per text its counts and groups (or their SHA-256), and the linked id pairs of all texts in order."""
    texts_ = [t or "" for t in texts]
    sides = tokenizers.encode(texts_)
    wanted = pa.array([(" " + t).encode("utf-8") if t else None for t in texts_], pa.binary())
    whole = pc.is_valid(wanted)
    for lists, spelled in zip(sides, tokenizers.spelled):
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelled.take(lists.values)), b"")
        whole = pc.and_(whole, pc.fill_null(pc.equal(joined, wanted), False))
    first, second = (_ends(lists.filter(whole), spelled, name) for lists, spelled, name in zip(sides, tokenizers.spelled, "ab"))
    joined = _sorted(first.join(second, "place", join_type="full outer", use_threads=False), "place")
    a, b = joined["a"].combine_chunks(), joined["b"].combine_chunks()
    shared = pc.and_(pc.is_valid(a), pc.is_valid(b))
    # A token covers all cuts up to its own end.
    pairs = pc.bit_wise_or(pc.shift_left(pc.fill_null_backward(a), 32), pc.fill_null_backward(b))
    kept = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    doc = (joined["place"].to_numpy() >> 32).astype(np.int64)
    count = lambda rows: np.bincount(kept[doc[rows]], minlength=len(texts)) if len(kept) else np.zeros(len(texts), np.int64)
    valid = lambda column: column.is_valid().to_numpy(zero_copy_only=False)
    counts = {"n_a": count(valid(a)), "n_b": count(valid(b)), "n_groups": count(shared.to_numpy(zero_copy_only=False)), "n_links": count(slice(None))}
    groups = np.full(len(texts), "", object)
    if len(kept):
        spelled = _groups(joined, shared, len(kept)).to_pylist()
        groups[kept] = spelled if keep_groups else [hashlib.sha256(g.encode()).hexdigest() for g in spelled]
    return pa.table({name: pa.array(n, pa.int64()) for name, n in counts.items()} | {"groups": pa.array(groups, pa.string())}), pairs


def align_tokens(
    docs: DataFrame, tokenizer_json: str, model: bytes, keep_groups: bool = True, chunk_bytes: int = 1 << 23, step_bytes: int = 1 << 18
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and of a piece model (B) on each row's text (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (token pairs
    with a byte in common), ``n_best`` (links whose id pair is the most frequent
    of its B id in all texts, ties included), ``count_sum`` (links of that id
    pair in all texts, summed over the row's links) and ``groups``
    (``a1,a2|b1;a3|b2,b3``; its SHA-256 unless ``keep_groups``).

    Both sides encode a space and the text, special strings as plain text. A
    text that is null or empty, or that one side does not give back byte for
    byte, has no tokens: zeros and an empty string. Repeated rows stay and
    count; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(TwoTokenizers(tokenizer_json, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared.value.load()
        number = TaskContext.get().partitionId() << 32
        ids, held, pairs, size = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            coded = pc.dictionary_encode(pa.chunked_array(pairs, pa.int64())).combine_chunks()
            coded = coded if isinstance(coded, pa.DictionaryArray) else coded.chunk(0)
            times = _sorted(pa.table({"link": coded.indices}).group_by("link", use_threads=False).aggregate([("link", "count")]), "link")
            links = coded.indices.to_numpy(zero_copy_only=False).astype("<u4")
            rows = {name: column.combine_chunks() for name, column in zip(held[0].column_names, pa.concat_tables(held))}
            ends = np.cumsum(rows["n_links"].to_numpy())
            rows |= {"chunk": pa.array(np.full(len(ids), number)), "doc_id": pa.array(ids, pa.int64())}
            rows["links"] = pa.array([links[end - n : end].tobytes() for end, n in zip(ends, rows["n_links"].to_numpy())], pa.binary())
            # The chunk's first row holds its pairs.
            for name, values in (("pairs", coded.dictionary), ("times", times["link_count"].combine_chunks())):
                rows[name] = pa.ListArray.from_arrays(pa.array([0] + [len(values)] * len(ids), pa.int32()), values)
            names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([rows[name] for name in names], names)

        for doc_ids, texts in _steps(batches, step_bytes):
            table, links = align(tokenizers, texts, keep_groups)
            ids += doc_ids
            held.append(table)
            pairs.append(links)
            size += sum(len(t or "") for t in texts)
            if size >= chunk_bytes:
                yield chunk()
                number += 1
                ids, held, pairs, size = [], [], [], 0
                pa.default_memory_pool().release_unused()  # workers stay, and stay as large as they once were
        if ids:
            yield chunk()

    path = new_folder(spark, "aligned")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, CHUNK_SCHEMA).write.parquet(path, compression="zstd")
    chunks = spark.read.parquet(path)
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p")).select("chunk", "at", "p.pairs", "p.times")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("n"))
    piece = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)).alias("piece")
    top = totals.groupBy(piece).agg(F.max("n").alias("top"))  # one row per piece of the vocabulary
    valued = totals.withColumn("piece", piece).join(F.broadcast(top), "piece").select("pairs", "n", (F.col("n") == F.col("top")).alias("best"))
    known = pairs.select(F.col("chunk").alias("of"), "at", "pairs").join(valued, "pairs").select("of", "at", "n", "best")
    counts = ("n_a", "n_b", "n_groups", "n_links")
    names = ("doc_id", *counts, "n_best", "count_sum", "groups")

    def summed(own: pa.Table, needed: pa.Table) -> pa.Table:
        links = np.frombuffer(b"".join(own["links"].to_pylist()), "<u4")
        ends = np.concatenate(([0], np.cumsum(own["n_links"].to_numpy())))
        sums = []
        for name in ("best", "n"):
            value = np.zeros(needed.num_rows, np.int64)
            value[needed["at"].to_numpy()] = needed[name].to_numpy()
            total = np.concatenate(([0], np.cumsum(value[links])))
            sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
        return pa.table([*(own[n] for n in ("doc_id", *counts)), *sums, own["groups"]], names)

    own = chunks.select("chunk", "doc_id", *counts, "groups", "links")
    schema = ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in names)
    return own.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(summed, schema)


def _steps(batches: Iterator[pa.RecordBatch], step_bytes: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of as many rows at a time as hold about ``step_bytes``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
            if size >= step_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def piece_model(path: str | None = None) -> bytes:
    """Content of a piece model's file; the default lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
