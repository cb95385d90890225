"""Market bars and news on Spark: publish, load, enrich, audit and report."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
