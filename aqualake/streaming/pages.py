"""Continuous ingestion of API page responses into the bronze result table.

Responses arrive in reception order. A stateful operator keyed by request
walks each request's pages with the same rules as the batch load (accept 200
or 206, retry 429/5xx/timeouts up to five attempts, stop after a short page or
at a failure); it emits only the accepted response of each page, so a page
delivered twice contributes once. Records are then exploded from the JSON
bodies inside the JVM and appended to a Parquet sink whose commit log, with
the checkpoint, makes a restart resume without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamReader
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aqualake.session import ship_package_code
from aqualake.sources.api import (
    ACCEPTED_STATUSES,
    MAX_ATTEMPTS,
    RESPONSE_SCHEMA,
    RESULT_FIELDS,
    RESULTS_ENDPOINT,
    RETRYABLE_STATUSES,
    page_records,
)

ACCEPTED_PAGE_SCHEMA = "request_id long, page int, periode_debut string, periode_fin string, body string"
PAGE_STATE_SCHEMA = (
    "next_page int, done boolean, pending_page array<int>, pending_attempt array<int>, "
    "pending_id array<long>, pending_status array<int>, pending_records array<int>, pending_size array<int>, "
    "pending_debut array<string>, pending_fin array<string>, pending_body array<string>"
)
_PENDING = ("page", "attempt", "response_id", "http_status", "n_records", "size", "periode_debut", "periode_fin", "body")


def walk_request_pages(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Advance one request's page walk with newly received responses.

    State: the next page expected, whether the walk ended, and responses for
    later pages that arrived early (kept until their turn).
    """
    request_id = key[0]
    if state.exists:
        (next_page, done, *pending_cols) = state.get
        pending = pd.DataFrame(dict(zip(_PENDING, pending_cols)))
    else:
        next_page, done, pending = 1, False, pd.DataFrame(columns=list(_PENDING))
    new = pd.concat(list(batches), ignore_index=True)
    rows = pd.concat([pending, new[list(_PENDING)]], ignore_index=True) if len(pending) else new[list(_PENDING)]
    rows = rows.sort_values(["page", "attempt", "response_id"], kind="stable")
    accepted = []
    left = []
    for r in rows.itertuples(index=False):
        if done or r.page < next_page:
            continue
        if r.page > next_page:
            left.append(r)
            continue
        if r.attempt > MAX_ATTEMPTS:
            continue
        status = None if pd.isna(r.http_status) else int(r.http_status)
        if status in ACCEPTED_STATUSES:
            accepted.append((request_id, int(r.page), r.periode_debut, r.periode_fin, r.body))
            n = -1 if pd.isna(r.n_records) else int(r.n_records)
            if n < int(r.size):
                done = True
            else:
                next_page += 1
        elif status is None or status in RETRYABLE_STATUSES:
            if r.attempt >= MAX_ATTEMPTS:
                done = True
        else:
            done = True
    # Early responses for pages the walk has not reached yet stay in state.
    left = [r for r in left if not done and r.page >= next_page]
    cols = list(zip(*left)) if left else [[] for _ in _PENDING]
    state.update(
        (int(next_page), bool(done), *[[None if pd.isna(v) else v for v in c] for c in cols])
    )
    yield pd.DataFrame(accepted, columns=["request_id", "page", "periode_debut", "periode_fin", "body"])


def accepted_pages_stream(responses: DataFrame) -> DataFrame:
    """Stream of accepted result pages (one row per page) from a stream of responses."""
    ship_package_code()
    prepared = responses.where(F.col("endpoint") == RESULTS_ENDPOINT).select(
        "request_id",
        "page",
        "attempt",
        "response_id",
        "http_status",
        F.json_array_length(F.get_json_object("body", "$.data")).alias("n_records"),
        "size",
        "periode_debut",
        "periode_fin",
        "body",
    )
    return prepared.groupBy("request_id").applyInPandasWithState(
        walk_request_pages,
        outputStructType=ACCEPTED_PAGE_SCHEMA,
        stateStructType=PAGE_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Explode accepted pages into bronze result rows (fields as text, audit columns added)."""
    parsed = pages.select("page", "periode_debut", "periode_fin", page_records(F.col("body")).alias("_r"))
    return parsed.select(
        *[F.col("_r").getItem(f).alias(f) for f in RESULT_FIELDS],
        F.lit(RESULTS_ENDPOINT).alias("source_api"),
        F.col("page").cast("int").alias("page_api"),
        F.current_timestamp().alias("ingestion_timestamp"),
        "periode_debut",
        "periode_fin",
    )


def file_stream(spark: SparkSession, schema, files_per_trigger: int | None = None) -> DataStreamReader:
    """Reader of a stream of files, oldest first.

    A micro-batch takes files up to 256 MB in all, so the number of batches, each
    with its own jobs and state commits, follows the amount of data and not the
    number of files; ``files_per_trigger`` sets a number of files instead.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", 256 << 20)
    return spark.readStream.schema(schema).option(*limit)


def ingest_responses(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    file_filter: str | None = None,
) -> DataFrame:
    """Run the ingestion over what ``source`` holds now, then return the sink table.

    ``source`` is a folder of Parquet files of page responses (``file_filter``
    picks files by name), read oldest first; the sink is appended to and,
    with the checkpoint, resumes where an earlier run stopped.
    """
    reader = file_stream(spark, RESPONSE_SCHEMA, files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(source)
    query = (
        records_from_pages(accepted_pages_stream(stream))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(records_from_pages(spark.createDataFrame([], ACCEPTED_PAGE_SCHEMA)).schema).parquet(sink)
