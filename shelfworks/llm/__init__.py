"""Operators that turn raw web text into training data for language models.

All operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty, and texts are never
  truncated.
- Operators that annotate rows preserve all input rows and columns and add their result columns.
  An input column with the same name as a result column is overwritten.
- Operators that compare rows read ``doc_id`` and ``text`` and ignore all other columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
