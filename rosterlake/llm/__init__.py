"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package, so installing it is optional.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
