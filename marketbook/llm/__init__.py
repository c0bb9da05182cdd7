"""Text corpus preparation for language-model training: scans, filters, deduplication, search, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text` and read no other columns. The exceptions are
mixing, which also reads `source`, and whitening, which reads `embedding` instead.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
