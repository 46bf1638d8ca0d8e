"""Metagenomics and variant analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only numpy and pyarrow installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
