"""Jobs and analyses exposed as ``(spark, folder)`` functions that run against a snapshot and return the result.

Snapshots (see `earshot.sources.snapshot`) are read-only. Jobs that write tables use a scratch warehouse
under ``spark.checkpoint.dir``, which makes these functions suitable for ad-hoc analysis and dry runs.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the equivalent
DuckDB query over the snapshot's tables. The tests compare the two.
"""
