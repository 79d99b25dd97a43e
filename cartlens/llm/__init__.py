"""Operators that prepare text corpora for training language models.

No other part of cartlens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need cartlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
