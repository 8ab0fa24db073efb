"""Groundfish catch, survey and biology analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks run without the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
