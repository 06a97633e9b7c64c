"""Models trained on historical exchange rates.

Spark builds the features and partitions the data by currency pair. Recurrences and matrix products run in NumPy,
vectorized over a batch of pairs within each task. Only parameters and fixed-size statistics leave the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
