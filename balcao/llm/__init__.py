"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules, in addition to those in
their own docstrings:

- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. They are ignored or passed through, unless overwritten by an output column.
- Results don't depend on partitioning or row order, so a retried task produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
