"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns its input rows with additional columns. Every row gets its own
result, including duplicates, and null text is treated as empty. Other columns pass through unchanged, nulls included,
unless an output column of the same name overwrites them. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
