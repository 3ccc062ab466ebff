"""quarry: batch and streaming analytics jobs on Spark DataFrames.

The package is organised as:

* ``quarry.sources``   – readers with declared schemas, file scans and table sinks
* ``quarry.functions`` – column expressions (safe number parsing, date keys, geometry)
* ``quarry.operators`` – reusable DataFrame operators (keyed dedup, audits, trends, ...)
* ``quarry.plans``     – end-to-end jobs grouped by business domain
* ``quarry.streaming`` – Structured Streaming jobs
"""

__all__ = ["session"]
