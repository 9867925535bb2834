"""A lakehouse for baseball pitch tracking on stock Apache Spark.

CSV files are ingested raw into *bronze*, parsed and merged into *silver*, and scored into *gold* by a model that
predicts the umpire's call on taken pitches.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run inside tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
