"""Transit analytics on Spark: from a live arrivals feed to a map of where the buses are heading."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
