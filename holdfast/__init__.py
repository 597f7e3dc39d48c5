"""Customer risk and retention analytics on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few helpers that run inside tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
