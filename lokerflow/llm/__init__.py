"""Operators for preparing language-model training data, each a DataFrame-in, DataFrame-out function.

Their Python helpers run inside Spark tasks and travel to the workers by
value, so executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
