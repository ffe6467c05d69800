"""Operators that prepare text for training language models.

Each module is one operator with a general interface over DataFrames of texts,
and one query over the ``documents``, ``pages`` or ``conversations`` table of a
data folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need only the installed libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
