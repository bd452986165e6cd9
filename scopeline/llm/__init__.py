"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Operators read only their documented columns, so extra columns cannot cause name collisions. Filters preserve them.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Every input row gets a result, including duplicates and rows with a null id. Empty input gives empty output.
- Texts are never split or truncated. A task holds one block of texts at a time, or a single oversized text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
