"""Code-quality analytics for large collections of Ada projects, built on Spark.

The package turns raw project tables (settings, source files, a rule catalog
with per-project overrides, configured report paths and the report files found
on disk) into result tables: per-file metrics, built-in rule issues, syntax
highlights, copy-detection tokens, duplicated blocks, imported analyzer issues
and unit-test totals.

Layout:

* ``sources``   -- readers of the input tables and the selection of files/reports
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks (lexer, rules, parsers)
* ``plans``     -- whole jobs and the summaries built on them
* ``streaming`` -- incremental and streaming variants of the jobs
"""

from codegauge.sources.tables import CodeTables, read_tables

__all__ = ["CodeTables", "read_tables"]
