"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder with production settings.

Functions that run in Python workers are shipped by value, so executors need
only the third-party packages, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
