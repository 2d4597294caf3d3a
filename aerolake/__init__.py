"""aerolake: a PySpark lakehouse for geo-tagged weather, traffic, air-quality and UV readings."""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's Python functions (pandas UDFs, state functions) to executors by value,
    # so workers run them without the package being installed on their machines.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
