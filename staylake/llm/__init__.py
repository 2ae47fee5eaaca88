"""Prepare web pages and documents as training data for language models.

Operators take a DataFrame and return it with their result columns added, replacing any existing
columns with the same names. Nothing else in the library imports this sub-package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
