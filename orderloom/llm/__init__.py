"""Text corpus preparation for language model training: cleaning, scoring, encoding and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is
treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
