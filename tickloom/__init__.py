"""Market tick analytics on Spark: ingestion, indicators, forecasts and dashboard metrics."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
