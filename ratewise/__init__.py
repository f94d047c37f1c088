"""ratewise: commission-rate resolution and lookup-log jobs on Spark.

Functions that run on executors (pandas UDFs, per-group state functions) are
defined in this package.  The package is registered with PySpark's
cloudpickle to be shipped by value, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
