"""Prepare a text corpus for language model training: extraction, filtering, deduplication, scoring and mixing.

Operators that add columns preserve every input row and column, and overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors need NumPy, PyArrow and zstandard installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
