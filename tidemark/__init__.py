"""tidemark: subscription and engagement analytics as Spark jobs.

Every job is a function from DataFrames to a DataFrame.  The modules are:

* ``tidemark.sources``   - table loaders and sinks (parquet, CSV, day-partitioned tables)
* ``tidemark.functions`` - Column helpers: state predicates, membership classifiers,
  time-zone and calendar arithmetic, text tokenisation
* ``tidemark.operators`` - reusable relational building blocks: distinct change
  logs, state as of a point in time, tolerance joins, seeded sampling, n-grams
* ``tidemark.plans``     - the analytics jobs, one module per domain
* ``tidemark.streaming`` - Structured Streaming and incremental-load jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
