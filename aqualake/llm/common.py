"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from aqualake.session import checkpoint_dir, ship_package_code

#: A word is a run of anything but ASCII white space; bytes.split() cuts at the same six characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and let Python workers run this package's functions."""
    ship_package_code()
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder, new for each call, on the storage that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tokenizer_text(path: str | None = None) -> str:
    """Content of a ``tokenizers`` file; the default lies in the folder that TOKENIZER_DIR names.

    The text travels with the tasks, so executors need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()
