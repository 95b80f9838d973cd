"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

All operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Every row is a document and gets a result, including duplicate rows and rows with a null id.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns are never read, so their names cannot cause collisions. Operators that return
  documents pass them through unchanged.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
