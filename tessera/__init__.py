"""tessera: batch and streaming data jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``functions``  - column expressions (JVM-style splitting, number parsing, folds).
* ``sources``    - readers and writers: tables, parsed records, cells, JDBC, files, messages.
* ``operators``  - reusable table operators (ranking, partitioning, cogroup, graphs, ML).
* ``plans``      - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming jobs over file and message streams.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to executors (pandas UDFs, stateful stream
# functions, partition callbacks) are pickled by value, so executors do not
# need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
