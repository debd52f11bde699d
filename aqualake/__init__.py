"""Drinking-water monitoring analytics on Apache Spark.

The package turns raw monitoring feeds (yearly sample, result and
commune-network extracts, and the paged results API) into bronze, silver and
gold layers, checks them against declarative quality rules, models them as a
star schema and answers compliance questions by year, commune and parameter.

Sub-packages:

* ``functions`` - column expressions (text cleaning, parsing, statuses).
* ``operators`` - reusable DataFrame-to-DataFrame operators.
* ``sources`` - file, table and API readers and writers.
* ``plans`` - the layer builders and the analytical queries.
* ``streaming`` - Structured Streaming versions of the API ingestion.
* ``jobs`` - one entry point per job, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
