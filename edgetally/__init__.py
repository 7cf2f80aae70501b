"""edgetally: batch and streaming analytics for CDN access logs on Apache Spark.

The package turns raw access-log records into per-domain and per-owner traffic
figures, and carries the supporting jobs a log pipeline needs: text and CSV
ingestion, record parsing with reject tables, joins with configuration tables,
top-n reports, time windows over streams, and sinks that stay correct when a
job is rerun or restarted.

Layout:
    functions  column expressions (strict parsing, tokenizing, time labels)
    sources    readers and writers for tables, files, topics, cell stores and
               document indexes
    operators  DataFrame -> DataFrame transformations
    plans      batch jobs taking (spark, tables_dir)
    streaming  Structured Streaming jobs over any streaming DataFrame
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (grouped pandas
# functions, per-partition resources) travel by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
