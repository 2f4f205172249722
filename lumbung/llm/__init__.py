"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and documents its input columns and edge-case handling.
``queries`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
