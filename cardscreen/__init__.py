"""Card-payment fraud screening on Apache Spark, in batch and streaming modes."""

import sys

from pyspark import cloudpickle

from cardscreen.config import Rules
from cardscreen.session import build_session

__all__ = ["Rules", "build_session"]
__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
