"""Operators that prepare text corpora for training language models.

Python functions of this package run inside Spark tasks. They are shipped to
the workers by value, so a worker needs the third-party libraries but not
this package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
