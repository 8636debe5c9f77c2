"""ebanista: sales, production, inventory and expense analytics on Spark.

The package turns the raw operational tables of a furniture maker (sales,
sale lines, production orders and batches, material purchases and the
material ledger, expenses, customers and the master catalogues) into
staging tables, a star-schema warehouse, balances, report datasets and data
quality reports.  Every function builds a lazy DataFrame plan; Spark decides
how to run it.

Layout:

- ``sources``   declared schemas, the raw table reader and table sinks
- ``functions`` column expressions shared by all plans (rounding, guarded
  division, calendar keys, month names, text repair)
- ``operators`` reusable DataFrame operators (current row per key, merges,
  key lookups, ordered per-group folds, data checks)
- ``plans``     the business logic: staging, marts, ledgers, views,
  measures, period comparisons, report datasets, quality
- ``streaming`` incremental balances with Structured Streaming
- ``jobs``      one function per named job, taking ``(spark, root)``
"""

__version__ = "0.1.0"
