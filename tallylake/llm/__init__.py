"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this package. Operators that add columns preserve all rows and
all other columns; an added column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
