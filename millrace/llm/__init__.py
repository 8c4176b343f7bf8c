"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Extra columns can have any
name without conflicting with an operator. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so it ships with each job; executors need only NumPy, PyArrow and the tokenizer library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
