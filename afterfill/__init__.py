"""Spark jobs for a fund manager's post-trade operations.

``sources`` read tables, report files and mail; ``operators`` are the DataFrame transformations;
``plans`` compose them into queries and complete jobs; ``sinks`` write tables and output files;
``streaming`` updates results incrementally as input arrives.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
