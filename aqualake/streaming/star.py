"""The API measurement fact kept current as page responses arrive.

Each micro-batch parses the records of its successful responses once and adds
them, with the response they came in, to a fact log; parameter definitions and
days it brings for the first time are numbered on in their dimensions. Of the
responses themselves only page facts are kept, without bodies. Which responses
count is decided when the fact is read, by the same page walk as in the batch
load over all page facts so far. So it does not matter how the stream was cut
into batches or in which order pages came.

Every batch writes folders of its own and may write them again: a restart
neither loses nor repeats a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aqualake.functions.dates import calendar_parts, parse_iso_date_time, utc_day
from aqualake.functions.text import clean_text, trim_spaces
from aqualake.operators.ids import bounded_surrogate_key
from aqualake.plans import api_star as api
from aqualake.sources import api as pages
from aqualake.sources.tables import LayerStore
from aqualake.streaming.pages import file_stream
from aqualake.streaming.status import read_log

PAGE_FACTS = (
    "response_id", "request_id", "endpoint", "code_departement", "periode_debut", "periode_fin", "page", "size", "attempt", "http_status",
)
PAGE_SCHEMA = (
    "response_id bigint, request_id bigint, endpoint string, code_departement string, periode_debut string, "
    "periode_fin string, page int, size int, attempt int, http_status int, n_records int"
)
FACT_SCHEMA = (
    "code_prelevement string, code_commune string, code_reseau string, parametres_id bigint, resultat_numerique double, "
    "statut_conformite string, date_id bigint, response_id bigint"
)
DEFINITION_SCHEMA = "parametres_id bigint, " + ", ".join(f"{f} string" for f in api.PARAMETER_FIELDS)
DAY_SCHEMA = "date_id bigint, date date, annee int, mois int, jour int, trimestre int"


class StarLog:
    """The stream's tables in ``store``, one folder per micro-batch in each."""

    def __init__(self, store: LayerStore, stream: str = "api_star"):
        self.store, self.stream, self.spark = store, stream, store.spark

    def path(self, table: str) -> str:
        return self.store.path(self.stream, table)

    def read(self, table: str, schema: str) -> DataFrame:
        return read_log(self.spark, self.path(table), StructType.fromDDL(schema))

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def extend(self, found: DataFrame, table: str, schema: str, keys: tuple[str, ...], batch_id: int) -> DataFrame:
        """Number the rows of ``found`` that earlier batches lack; return the dimension with them."""
        id_col = StructType.fromDDL(schema).names[0]
        earlier = self.read(table, schema).where(F.col("batch_id") < batch_id)
        top = earlier.agg(F.max(id_col)).first()[0] or 0
        known = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        new = bounded_surrogate_key(found.join(known, same, "left_anti"), id_col, keys)
        self.write(new.withColumn(id_col, F.col(id_col) + F.lit(top)), table, batch_id)
        return self.read(table, schema).where(F.col("batch_id") <= batch_id).drop("batch_id")


def add_responses(log: StarLog, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch of page responses to the star."""
    results = batch.where(F.col("endpoint") == pages.RESULTS_ENDPOINT)
    log.write(results.select(*PAGE_FACTS, pages.record_count(F.col("body")).alias("n_records")), "pages", batch_id)
    sent = results.where(F.col("http_status").isin(*pages.ACCEPTED_STATUSES))
    parsed = sent.select("response_id", "page", "periode_debut", "periode_fin", "received_at", pages.page_records(F.col("body")).alias("_r"))
    added = F.map_filter("_r", lambda name, _: ~name.isin(*pages.RESULT_FIELDS))
    records = parsed.select(
        *[F.col("_r").getItem(f).alias(f) for f in pages.RESULT_FIELDS],
        added.alias("champs_ajoutes"),  # fields the API has added since
        F.lit(pages.RESULTS_ENDPOINT).alias("source_api"),
        F.col("page").alias("page_api"),
        F.col("received_at").alias("ingestion_timestamp"),
        "periode_debut",
        "periode_fin",
        "response_id",
    )
    log.write(records, "records", batch_id)
    stored = log.spark.read.schema(records.schema).parquet(f"{log.path('records')}/batch_id={batch_id}")

    definitions = log.extend(stored.select(*api.PARAMETER_FIELDS).distinct(), "definitions", DEFINITION_SCHEMA, api.PARAMETER_FIELDS, batch_id)
    day = utc_day(parse_iso_date_time(clean_text("date_prelevement"))).alias("date")
    days = stored.select(day).where("date is not null").distinct().withColumns(calendar_parts("date"))
    calendar = log.extend(days, "days", DAY_SCHEMA, ("date",), batch_id)
    fact = api.fact_analyses(api.silver_results(stored, definitions, keep=["response_id"]), calendar, keep=["response_id"])
    log.write(fact, "fact", batch_id)


def run_star_stream(spark: SparkSession, source: str, log: StarLog, files_per_trigger: int | None = 1) -> None:
    """Process what ``source`` holds now and has not been processed yet, oldest files first."""
    stream = file_stream(spark, pages.RESPONSE_SCHEMA, files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: add_responses(log, batch, batch_id))
        .option("checkpointLocation", log.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_fact(log: StarLog) -> DataFrame:
    """Fact rows of all accepted pages, with the parameter's code and the day in place of their ids."""
    walked = pages.walk_pages(pages.page_outcomes(log.read("pages", PAGE_SCHEMA)))
    accepted = walked.where("reached and kind = 'ok'").select("response_id")
    codes = log.read("definitions", DEFINITION_SCHEMA).select("parametres_id", trim_spaces("code_parametre").alias("code_parametre"))
    days = F.broadcast(log.read("days", DAY_SCHEMA).select("date_id", "date"))  # bounded by the calendar
    fact = log.read("fact", FACT_SCHEMA).join(accepted, "response_id", "left_semi").join(codes, "parametres_id").join(days, "date_id")
    return fact.select("code_prelevement", "code_commune", "code_reseau", "code_parametre", "date", "resultat_numerique", "statut_conformite")


def failed_requests(log: StarLog) -> DataFrame:
    """Requests that ended without a short page so far, with page, attempts and last status."""
    return pages.fetch_audit(log.read("pages", PAGE_SCHEMA)).where("issue = 'echec'")
