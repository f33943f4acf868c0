"""Spark jobs over quarterly accounting filings of health-plan carriers.

The package turns raw ledger lines, landed archives and the carrier registry into a
consolidated, enriched and validated claims-expense ledger, loads a star-schema
warehouse (one carrier dimension, one expense fact) and answers year-to-date
questions over it: growth rankings, regional totals, market comparisons, audits,
search and per-carrier history.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, joins, aggregations and windows, so Catalyst can push filters
into the Parquet scans and whole-stage codegen keeps the work in the JVM.
Python runs on executors only to open ZIP archives.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
