"""Prepare a text corpus for language model training: filtering, deduplication and packing.

Operators select only the columns they need, so extra input columns never collide with output
columns. Empty input produces empty output. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
