"""Readers, writers and storage helpers.

* :mod:`stopwise.sources.tables` - read Parquet tables with declared schemas.
* :mod:`stopwise.sources.storage` - file-system helpers over the Hadoop API,
  so paths may live on any cluster file system.
* :mod:`stopwise.sources.feeds` - raw feed lines, batch or streaming, and
  arrival-ordered replay of a stored feed into a landing folder.
* :mod:`stopwise.sources.sinks` - per-batch output folders, the saved visit
  matrix, saved models and versioned published tables.
"""
