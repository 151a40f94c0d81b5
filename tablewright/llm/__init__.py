"""Text preprocessing for language-model training, from web archives to packed token files.

The rest of the library does not depend on this package.
"""

from pyspark import cloudpickle

import tablewright

# Pickle the package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(tablewright)
