"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to the
tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
