"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. `README.md` in this directory lists the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
