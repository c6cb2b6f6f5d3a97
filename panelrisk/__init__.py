"""Spark jobs for credit-risk scoring on panel data of dated customer statements."""

import sys

from pyspark import cloudpickle

# Pickle this package's Arrow functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
