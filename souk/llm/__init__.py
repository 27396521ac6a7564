"""Operators for preparing and checking text corpora.

Functions of this package travel to the executors with the tasks that call
them, so the executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
