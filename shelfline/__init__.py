"""Shelfline: retail demand forecasting on Apache Spark.

- ``functions``: column expressions (parsing, date parts, rolling statistics, metrics).
- ``operators``: DataFrame transformations (reshaping, features, splits, model fitting).
- ``learners``: NumPy routines that run on individual series inside Spark tasks.
- ``sources``: readers, writers and persisted tables.
- ``plans``: batch jobs built from the above.
- ``streaming``: jobs that update tables as new files arrive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
