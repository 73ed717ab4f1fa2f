"""Text corpus preprocessing for language model training.

The operators clean, deduplicate, mix, tokenize and pack documents. They take DataFrames with fixed
column names (``doc_id`` and ``text``, ``vec_id`` and ``embedding``, ``url``, ``html``) and are
unaffected by extra columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
