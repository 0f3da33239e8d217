"""Prepare text corpora for language-model training.

Row-wise operators take an input column name and ``keep``, the columns to pass through to the
output. Other columns are never read. If a passthrough column has the same name as a result
column, the result column replaces it.
"""

import sys

from pyspark import cloudpickle

# Pickle these operators by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
