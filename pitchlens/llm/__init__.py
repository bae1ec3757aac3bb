"""Operators that turn crawled text into training data: filters, copies, leaks, mixing, sharding, scoring.

Each module holds one operator: a function from DataFrames to a DataFrame.
Python code that runs inside tasks travels with the tasks, so executors need
numpy, pyarrow and the module's own third-party packages, but no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
