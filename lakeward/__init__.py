"""lakeward: incremental file ingestion and data-quality checks on Apache Spark.

The library lands raw files into bronze tables with schema inference, evolution
and rescue, checks tagged SQL rules while it writes, keeps an event log of every
run, and reports on that log.  It also refreshes bronze/silver/gold tables,
merges change feeds into current tables, profiles tables and generates
look-alike synthetic data.  Everything runs as Spark DataFrame, SQL and
Structured Streaming jobs.

Package layout:

* ``sources``   - readers for landed tables, CSV/JSON/Parquet folders, event logs
* ``functions`` - column-level helpers (text cleaning, dates, event JSON paths)
* ``operators`` - DataFrame-to-DataFrame building blocks (rules, latest-by-key,
  profiles, generators, samples)
* ``plans``     - the reports and tables, each a job of ``(spark, tables_dir)``
* ``streaming`` - incremental ingestion, streaming de-duplication and metrics,
  bronze/silver/gold refresh
* ``sinks``     - catalog tables, idempotent batch commits, file-system helpers
"""

__version__ = "0.1.0"
