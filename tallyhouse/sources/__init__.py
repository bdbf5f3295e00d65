"""Data sources and sinks: delimited files, the catalog, stored tables and scratch space."""
