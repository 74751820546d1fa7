"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with a ``text`` column, plus ``doc_id`` where documents need an identifier. Unless documented
otherwise, an operator returns every input row and adds its output columns, replacing input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
