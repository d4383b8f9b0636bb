"""tablewright: DataFrame and Structured Streaming jobs for web and operational data.

Functions that run inside worker processes (``applyInPandas``, ``mapInPandas``,
user-defined table functions) live in this package; registering the package
for pickling by value ships them to executors without installing it there.
"""

from pyspark import cloudpickle as _cloudpickle

import tablewright as _self

_cloudpickle.register_pickle_by_value(_self)
