"""Purchasing, stock and supplier-quality analytics on Spark.

Functions that run inside Python workers (the ordered folds) are pickled by
value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
