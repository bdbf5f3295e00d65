"""Batch jobs and reports for the ``telecom``, ``bank`` and ``sales`` domains, plus ``intake`` checks.

Reports take ``(spark, data_dir)``, where ``data_dir`` holds the extracts as Parquet tables, and
return a DataFrame. Reports that write tables also accept an ``output_dir``; if it is omitted, the tables
are written to scratch space and last for the lifetime of the application. Jobs read delimited files.

Each package's ``sql`` module has reference DuckDB queries that reproduce the exact results for the tests.
"""
