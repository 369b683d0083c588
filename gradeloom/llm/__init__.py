"""Text corpus preprocessing for language-model training.

The operators accept any DataFrame with their documented columns, usually an integer ``doc_id`` and
a ``text``. They read no other columns, so additional columns may have any name. ``jobs`` applies each
operator to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
