"""Spark jobs for the image classifier lifecycle: datasets, training, selection, registry and serving."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need numpy and pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
