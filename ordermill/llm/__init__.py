"""Prepare text for language model training: filter, deduplicate, mix, tokenize and pack it.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Spark handles
partitioning and shuffles, and NumPy processes one bounded batch at a time within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
