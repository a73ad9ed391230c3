"""Spark jobs that ingest, store, search and report on pet health records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
