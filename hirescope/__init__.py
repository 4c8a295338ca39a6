"""Job-market analytics for French manufacturing, on Spark.

``functions`` contains column expressions, ``operators`` contains domain-agnostic DataFrame
transformations, and ``sources`` reads and writes tables through ``storage``. ``plans`` composes
these into analyses. ``jobs``, ``streaming`` and ``learning`` run them and persist the results.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few functions that run in Python workers by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
