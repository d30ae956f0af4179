"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame. The module of an
operator states its method, its result for odd input (nulls, empty texts,
ties, repeated rows) and ends with a job of ``(spark, source_dir)`` that
applies it to a whole table. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel by value, so that executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
