"""NumPy kernels that run inside Spark tasks, each on a size-checked partition of the graph.

The kernels are pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
