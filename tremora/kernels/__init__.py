"""Kernels that run in Python workers on bounded-size chunks of data.

Spark partitions, shuffles and merges the data. Kernels are pickled by value, so executors need
NumPy and Arrow but not this package. Kernels must therefore not import from the rest of Tremora.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
