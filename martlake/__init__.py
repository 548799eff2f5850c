"""martlake: a Spark-native sales lakehouse.

Turns raw marketplace order exports (bronze) into typed Parquet tables
(silver) and one wide analysis table (gold ``sales``), registers every layer
in the Spark catalog, and answers the reporting questions a data team asks of
those tables.  Everything runs as DataFrame / SQL / Structured Streaming jobs.

Sub-packages:

* ``sources``   – CSV export parsing, Parquet and catalog I/O, raw table access
* ``functions`` – column expressions (exact money sums, text folding, row width, parsing)
* ``operators`` – relational building blocks (cleaning, the gold joins, layout, quality, itemsets, models)
* ``plans``     – end-to-end jobs and reports, each callable as ``f(spark, source)``
* ``streaming`` – Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
