"""Text preprocessing operators for LLM training. No other subpackage imports this one.

The package is pickled by value and shipped with tasks, so executors only need its third-party
dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
