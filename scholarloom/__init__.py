"""Harvest, flatten, embed and cluster scholarly-article metadata on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
