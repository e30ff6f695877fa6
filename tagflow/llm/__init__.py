"""Corpus preparation for language model training: filtering, deduplication, tokenization, packing and archiving.

The operators take a DataFrame of documents with `doc_id` (long) and `text`; some also read `lang`, `source` and
`n_chars`. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
