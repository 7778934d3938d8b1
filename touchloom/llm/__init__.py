"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``; some operators also need ``lang`` or ``source``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package. Broadcast
# variables are pickled differently and must not reference any class from this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
