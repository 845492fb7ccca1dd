"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame and the names of its id and text columns. Ids must be integers.
Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
