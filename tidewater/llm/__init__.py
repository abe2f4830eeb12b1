"""Operators that prepare text corpora for training language models: filtering,
deduplication, mixing, tokenising and search, each as a Spark job.

Functions of this package travel to the executors by value, so executors need
numpy and PyArrow but not the package itself."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
