"""Operators that prepare text and embeddings for training language models. See README.md in this directory."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
