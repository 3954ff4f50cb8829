"""Preparing text for language-model training, as Spark jobs.

Functions of this package that run in Python workers travel with the job, so
the workers need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
