"""Market time-series research on Spark: ingestion, indicators, regimes, forecasts and backtests."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
