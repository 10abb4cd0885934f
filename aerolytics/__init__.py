"""aerolytics: airline punctuality analytics on Apache Spark.

The library turns a flights fact table and its airport and airline dimensions
into punctuality reports, data-quality checks, network statistics and live
feed aggregates.  Every job is a chain of DataFrame transformations, so
Catalyst plans it and it runs unchanged from a laptop to a large cluster.

Subpackages:

* ``sources``   readers and writers (Parquet tables, positional CSV, console)
* ``functions`` column expressions (lenient number parsing, dates, clocks)
* ``operators`` schema-agnostic table operators (filters, joins, top-N ...)
* ``plans``     the flight jobs and reports built from those operators
* ``streaming`` Structured Streaming jobs over the flight status feed and
  arriving flight files
* ``jobs``      every job as ``f(spark, data_dir)`` over a folder of Parquet tables
"""

__version__ = "0.1.0"
