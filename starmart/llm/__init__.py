"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface over DataFrames; ``jobs`` applies
them to whole tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
