"""Preparing text for language-model training: filtering, deduplication, mixing, formatting
and binary output, each as a DataFrame operator that runs on the executors."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value: they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
