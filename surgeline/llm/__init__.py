"""Operators that prepare text for training language models.

Functions that run on executors are sent there whole, so workers need no copy of
this package on their Python path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
