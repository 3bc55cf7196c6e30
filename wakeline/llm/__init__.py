"""Operators that prepare text corpora for training language models. No other package depends on this one."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
