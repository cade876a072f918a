"""Explain and predict product returns from retail order lines with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors need only NumPy,
# pandas and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
