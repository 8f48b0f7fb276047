"""Operators that turn a text corpus into training data for language models.

The operators take DataFrames rather than paths; ``queries`` applies them to stored tables.
A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's Python functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
