"""Detect anomalies in call detail records with Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialised with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
