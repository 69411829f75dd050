"""Operators that turn crawled text into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators
ignore all other columns, treat null text as empty, return a result for every row (including
duplicates and rows with a null id), and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
