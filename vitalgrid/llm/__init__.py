"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and search.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Token ids are packed into one binary value per row
as little-endian unsigned 32-bit integers. Nothing else in vitalgrid depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
