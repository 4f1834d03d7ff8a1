"""strata: layered (bronze → silver → gold) data pipelines on Apache Spark.

The package is organised by role:

* ``functions`` – column expressions: tolerant parsers, exact money rounding,
  the prorated-credit function and the text encoder.
* ``sources`` – readers and writers: landed files, broker envelopes, CSV
  folders, database extracts, table sinks.
* ``operators`` – reusable DataFrame → DataFrame building blocks: quality
  rules, upserts, type-2 history, change feeds, ranking, exact medians,
  similarity search, profiling.
* ``plans`` – the domain pipelines (energy metering, retail orders, taxi
  trips, database loads, support tickets) composed from the above.
* ``streaming`` – Structured Streaming runners for incremental ingestion and
  continuously maintained results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
