"""Text corpus preparation for LLM training: archives, filtering, deduplication and packing.

Documents have an integer ``doc_id`` and a ``text`` column. The rest of the library does not import
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
