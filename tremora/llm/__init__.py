"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Functions that run in Python workers are
pickled by value, so executors need their third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
