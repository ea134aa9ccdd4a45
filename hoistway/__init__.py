"""Lift-fleet telemetry on Spark: ingest, storage, reports, alerts and forecasts."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
