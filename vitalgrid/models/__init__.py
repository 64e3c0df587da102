"""Mortality classifiers, and the Spark jobs for training and inference."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need only NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
