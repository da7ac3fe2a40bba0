"""Named queries that expose every report and job as ``query(spark, data_dir)`` over one directory of tables.

The default dates and filters are examples for the sample datasets. They can be overridden with keyword arguments, and
the CLI never applies them. A query that modifies a table runs on a copy in the shared scratch directory and returns
the result read back from there, so ``data_dir`` is never written to.

Each query module has ``.sql`` files alongside it with equivalent DuckDB queries; the tests compare the results.
"""
