"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share three conventions: null
text is treated as empty, columns that an operator does not need are never inspected, and an output
column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
