"""Operators that turn a crawled text corpus into training data for language models.

Unless documented otherwise, each operator returns one row per input row, including duplicates, and
treats null text as empty. Input columns are preserved unless an output column of the same name
overwrites them. Very long texts are never truncated: each is processed in its own batch by a single
task, using up to roughly 20 times the text's size in memory.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
