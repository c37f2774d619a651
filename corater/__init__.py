"""Similarity search and collaborative filtering over large rating tables, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
