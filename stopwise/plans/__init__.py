"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads
the tables it needs from ``tables_dir`` (``<name>.parquet`` each) and
returns its result lazily; jobs that must persist results (models,
published recommendations, streaming outputs) write them below the
session's checkpoint folder and return what they wrote, read back.

* :mod:`stopwise.plans.feed_reports` - parsing, stop counts, rankings,
  data quality and arrival load over the raw feeds.
* :mod:`stopwise.plans.model_reports` - the saved visit matrix, ALS
  training and recommendations.
* :mod:`stopwise.plans.stream_jobs` - the streaming jobs, replaying a
  stored feed in arrival order.
* the ``*_sql`` modules beside them - DuckDB statements of what the exact jobs
  return, used to cross-check them.
"""
