"""Operators that turn a raw corpus into training data for language models.

See ``README.md`` in this folder for details. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
