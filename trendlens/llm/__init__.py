"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Task code is pickled by value, so executors
need the third-party dependencies installed but not the library itself.
"""

from pyspark import cloudpickle

import trendlens

cloudpickle.register_pickle_by_value(trendlens)
