"""Customer analytics on Spark: load, clean, profile, aggregate, classify and segment.

``functions`` contains column expressions, ``sources`` contains readers and stored tables, and ``operators``
contains schema-agnostic transformations. ``plans`` and ``streaming`` combine them into the telecom, bank and
sales jobs.
"""

__version__ = "0.1.0"
