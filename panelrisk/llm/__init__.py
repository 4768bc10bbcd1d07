"""Prepare text corpora for model training: extract, filter, deduplicate, mix, shard, archive.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the library installed. This only works
# if executor-side code does not reference library code outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
