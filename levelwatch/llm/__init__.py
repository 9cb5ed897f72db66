"""Operators that prepare text corpora for language-model training, at corpus scale."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the tasks by value: executors need its third-party
# libraries, but no copy of the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
