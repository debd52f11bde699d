"""Delimited-file readers and writers with file lineage.

Yearly extracts may list their columns in another order or add columns. A
single CSV scan would bind every file by the first file's header positions,
silently swapping values, so files are grouped by header and each group is
scanned on its own; the groups are then stacked by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.operators.columns import union_by_name

# File year: the four digits of a name ending in _DDDD.txt (DIS_PLV_2023.txt -> 2023).
FILE_YEAR_PATTERN = "_([0-9]{4})\\.txt$"


def file_year(c: Column | str) -> Column:
    """Four-digit year of a file name ending in ``_DDDD.txt``, else the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, FILE_YEAR_PATTERN, 1)


def list_files(spark: SparkSession, pattern: str | Sequence[str]) -> list[str]:
    """Paths matching a glob; an empty match is an error.

    Only file paths are listed: the content column of the binary-file source
    is pruned, so no file body is read.
    """
    patterns = [pattern] if isinstance(pattern, str) else list(pattern)
    try:
        listing = spark.read.format("binaryFile").load(patterns).select("path")
        paths = sorted(r["path"] for r in listing.collect())
    except Exception as exc:  # the reader raises when a pattern matches nothing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            paths = []
        else:
            raise
    if not paths:
        raise FileNotFoundError(f"no file matches {patterns}")
    return paths


def _local_header(path: str, sep: str) -> tuple[str, ...] | None:
    """The header record of a file on the local file system, read directly; None elsewhere.

    Only the first record is read, so grouping many files by header costs a
    few bytes per file instead of one small job per file.
    """
    import csv
    from urllib.parse import unquote, urlparse

    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return None
    local = unquote(parsed.path) if parsed.scheme == "file" else path
    try:
        with open(local, newline="", encoding="utf-8-sig") as handle:
            first = next(csv.reader(handle, delimiter=sep, quotechar='"', doublequote=True), [])
    except (OSError, UnicodeDecodeError):
        return None
    return tuple(first)


def _reader(spark: SparkSession, sep: str, multiline: bool):
    reader = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
    )
    return reader.option("multiLine", "true") if multiline else reader


def csv_glob_scan(
    spark: SparkSession,
    pattern: str | Sequence[str],
    sep: str = ",",
    multiline: bool = False,
    lineage: bool = True,
) -> DataFrame:
    """Read every matching delimited file as text, binding columns by name.

    Files are grouped by their header line (one tiny read per file), each
    group is one parallel scan, and groups are stacked by name with missing
    columns null. With ``lineage`` a ``source_file`` column holds the file
    name. Quoted fields may hold separators and doubled quotes;
    ``multiline`` allows line breaks in them too; such files cannot be split, so use it only where needed.
    """
    paths = list_files(spark, pattern)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = _local_header(path, sep)
        if header is None:
            header = tuple(_reader(spark, sep, multiline).csv(path).columns)
        groups.setdefault(header, []).append(path)
    frames = []
    for header, files in groups.items():
        df = _reader(spark, sep, multiline).csv(files)
        if lineage:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        frames.append(df)
    return union_by_name(frames)


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """Write text columns as delimited files with a header, keeping values as they are.

    Whitespace is preserved (both ``ignore*WhiteSpace`` options off) and fields
    holding the separator, a quote or a line break are quoted with doubled
    quotes. Null and the empty string are both written as an empty field.
    An existing folder is an error unless ``mode`` says otherwise.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str = ";", schema=None) -> DataFrame:
    """Read delimited files written by :func:`write_delimited`, every column as text
    unless a schema is given (no type guessing: ``09`` stays ``09``)."""
    reader = _reader(spark, sep, multiline=True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
