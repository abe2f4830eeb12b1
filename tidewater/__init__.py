"""tidewater: batch and streaming data jobs for app-install reporting on Spark.

The package is organised by role:

* ``sources``   - readers and writers (tables, text, JSON, ORC, JDBC, catalog, topics).
* ``functions`` - column expressions (tokenising, null normalising, byte codecs, time buckets).
* ``operators`` - DataFrame-to-DataFrame building blocks (aggregates, joins, ranking,
  set operations, layout, keyed cell tables, user aggregates).
* ``streaming`` - Structured Streaming jobs built on ``foreachBatch`` and the batch operators.
* ``plans``     - ready-made jobs over the install, text, goods, crawl, cell and topic tables,
  each a function of ``(spark, folder)`` returning a DataFrame.
"""

__version__ = "0.1.0"
