"""Turns raw documents into training sequences, stage by stage.

Each stage takes the documents its predecessor kept and applies one corpus
operator; its result is stored and read again, so a lost executor costs at most
one stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm import cascade, jaccard, mixing, packing, secrets
from aqualake.llm.common import new_folder, read_table, tokenizer_text
from aqualake.session import ship_package_code


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is such a column, up to date with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule.

    Short texts may be good ones and stay; null texts and texts without a word
    go. Each of several equal rows is judged alike.
    """
    ship_package_code()
    return cascade.filter_documents(docs, cascade.order_rules(docs, cascade.RULES_FOR_ANY_LENGTH))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by file and place in it, of each group of near copies.

    Near copies share 80 % or more of their five-word shingles. ``docs`` must be
    read from files: rows are told apart by file and place in it, which stay the
    same however a later scan is split, so repeated and missing ids do no harm.
    Null texts and texts without words are linked to nothing and stay.
    """
    ship_package_code()
    # Each document travels as one value, so that its columns can have any names.
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    texts = rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = jaccard.linked_components(texts, width=5, percent=80)
    places = docs.select(row.alias("doc_id"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    first = groups.join(places, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", "place").alias("first"))
    return rows.join(first, F.col("row") == F.col("first"), "left_semi").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; null and empty texts and repeated rows stay as they are."""
    ship_package_code()
    return _with_length(secrets.hide_secrets(docs, secrets.fit_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents from each source to its target weight, some twice; texts without words go."""
    return _with_length(mixing.take_documents(docs, mixing.mix_sources(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into token sequences of power-of-two lengths; a null or empty text is one end id.

    The encoder keeps fewer pieces than it does alone, as Python workers still
    hold memory from the stages before.
    """
    ship_package_code()
    return packing.pack_documents(docs, tokenizer_text(), end_id=0, max_pieces=300_000, batch_chars=2_000_000)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
