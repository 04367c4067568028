"""Operators that prepare a text corpus for training a language model.

Each operator is a DataFrame transformation in its own module; ``queries`` applies them to the
tables in a data directory. ``documents`` defines their shared rules for handling edge-case rows.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
