"""Training corpus preparation: search, deduplication, filtering, tokenization, packing and sharding.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. Other columns pass through
unchanged, unless a result column has the same name and overwrites them, as with `withColumn`.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
