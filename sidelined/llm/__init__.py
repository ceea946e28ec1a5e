"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies each one to a directory of tables. See
``corpus.documents`` for how they handle nulls and duplicate ids. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
