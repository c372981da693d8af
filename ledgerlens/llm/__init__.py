"""Operators for preparing text corpora for language-model training.

Functions of this package that run in Python workers are sent along with the
job, so executors need not have the package installed.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
