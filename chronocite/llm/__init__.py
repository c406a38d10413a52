"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with ``doc_id bigint`` and ``text string`` and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- An operator that returns its input rows preserves all extra columns, but overwrites any that share
  a name with an output column. Its temporary columns never collide with input columns.

Task code is pickled by value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
