"""Text preparation for language model training: scanning, filtering, deduplication, formatting and mixing.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and
columns, and an output column replaces an input column of the same name. Code that runs in Python
workers is pickled by value, so executors need NumPy, pandas and PyArrow but do not need Purser installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
