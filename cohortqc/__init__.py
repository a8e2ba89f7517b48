"""Quality control and summary analysis of genomic variant calls across study cohorts."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that helpers used in Python tasks are serialized with the task.
# Executors then need only PySpark, NumPy, pandas and Arrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
