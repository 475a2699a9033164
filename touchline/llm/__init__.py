"""Operators for preparing a training corpus: filtering, deduplication, search, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
