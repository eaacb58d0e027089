"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
parameters, and a corpus-level function of (spark, raw_dir) that applies it to
the documents table and derives the published columns.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so the
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
