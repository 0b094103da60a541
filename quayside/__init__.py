"""quayside: load, move and transform tables and message streams on Spark.

Subpackages:

* ``sources``    readers for tables, text lines, delimited files and file lists
* ``sinks``      appends, staged overwrites, text exports and load reports
* ``functions``  column expressions: field splitting, typed conversion,
                 repeatable random draws, payload decoding
* ``operators``  DataFrame operators: row replication, user functions with
                 lifecycle hooks, skew-safe ranking, sketches, graph linking
* ``plans``      the named jobs and reports built from the pieces above
* ``streaming``  Structured Streaming jobs over the message feed
"""

__version__ = "0.1.0"
