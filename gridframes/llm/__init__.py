"""Operators for preparing language-model training data on Spark.

Each module holds one operator over DataFrames of documents, pages or
vectors. Python code that runs inside tasks is shipped by value, so executors
need only numpy and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
