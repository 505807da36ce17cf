"""Prepare text for language model training: filtering, deduplication, mixing and packing.

A corpus is a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
