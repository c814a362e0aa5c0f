"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Each operator reads only the specified input columns, so other columns may have any name. Unless
documented otherwise, it returns one row per input row, including duplicates, and empty input gives
empty output. The output contains the ``keep`` columns, with nulls preserved, followed by the
operator's output columns. On a name collision, the output column replaces the passthrough column.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
