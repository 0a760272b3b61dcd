"""cardflow: a PySpark pipeline for card-catalogue and marketplace-price analytics.

Layers, from raw to gold:

* ``sources``   - landing envelopes, saved API responses, seed files, lookups, calendar.
* ``operators`` - reusable DataFrame operators: JSON flattening, keyed latest rows,
  gapless numbering, type-2 history, incremental merges, data-quality rules.
* ``functions`` - Column builders for prices, penalties, flags, calendars and noise.
* ``plans``     - the pipeline tables (flat, staging, history, dimensions, facts),
  quality rule sets, reports and whole builds.
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``jobs``      - one ``(spark, source_dir)`` function per runnable query.
"""

__all__ = ["jobs", "operators", "plans", "sources", "functions", "streaming"]
