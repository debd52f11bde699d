"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and covers the whole table; the
digest columns (checksums, counts) are worked out from the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm import alignment, cascade, collisions, hilbert, jaccard, mixing, packing, ppm, secrets, transducer, wavelet
from aqualake.llm.common import new_folder, read_table, tokenizer_text
from aqualake.session import checkpoint_dir


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix token files and check every document read back."""
    path = new_folder(spark, "tokens")
    wavelet.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_text(), end_id=2)
    return wavelet.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into power-of-two pieces, each a sequence without padding."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_text(), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality cascade, rules ordered by measured cost and rejections."""
    docs = read_table(spark, data_dir, "documents")
    return cascade.judge_documents(docs, cascade.order_rules(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source weights 3, 1, 2 to one and a half times their words."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "first_shard")


def curve_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents in 24 shards along a Hilbert curve over source, size and id, and describe them as read back.

    Places are worked out without the texts, which then join them by file and row.
    """
    checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    row = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text", *row)
    dims = {"source": hilbert.text_rank(F.col("source")), "size": F.col("size"), "doc_id": F.col("doc_id")}
    slim = docs.select("doc_id", "source", size, checksum, "file", "row").checkpoint()
    placed = hilbert.curve_shards(slim, dims, shards=24, ties=["text_crc32", "doc_id", "size", "source", "file", "row"])
    whole = docs.join(placed.select("file", "row", "curve", "shard", "slot"), ["file", "row"]).drop("file", "row")
    path = new_folder(spark, "shards")
    hilbert.write_shards(whole, path)
    stored = spark.read.schema(whole.schema).parquet(path)
    return stored.select(
        "doc_id", size, checksum, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents by patterns and by the fitted model."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_model(docs))
    spell = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spell(base), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans")
    )


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents whose four-word shingles overlap by 85 % or more."""
    return jaccard.linked_components(read_table(spark, data_dir, "documents"))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return collisions.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a byte model and by word counts learned from nine tenths of them."""
    return ppm.score_documents(ppm.stored_chunks(read_table(spark, data_dir, "documents")), "chunk")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer on all documents."""
    docs = read_table(spark, data_dir, "documents")
    out = alignment.align_tokens(docs, tokenizer_text(), alignment.piece_model(), keep_groups=False)
    return out.withColumnRenamed("groups", "groups_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents and tell which exceed a context of 1024."""
    return transducer.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_text())
