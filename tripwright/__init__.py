"""Bus telemetry on Spark: from dongle messages to trip records, live alerts and fleet analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
