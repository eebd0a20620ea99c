"""Preparation of language-model training data: filtering, deduplication, mixing and packing.

Each module holds one operator, a function from DataFrames to a DataFrame, and the query that
applies it to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's worker code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
