"""Daily market data on Spark: from landed downloads to ranked, oil-aware investment signals."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks.
# Executors then need only numpy and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
