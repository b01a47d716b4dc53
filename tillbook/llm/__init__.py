"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. Operators take and return DataFrames, and
read only the columns listed in their docstrings. Operators that pass input columns through overwrite
any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
