"""Preparing text for language-model training: deduplication, privacy, licences, mixing, packing.

Every operator takes and returns DataFrames. Code that runs in Python tasks is sent along with the
job, so executors need numpy, pyarrow and xxhash but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
