"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with the columns `doc_id` and `text` and follow these conventions:

- Every input row produces one output row, unless the operator is a filter. Ids may be null or
  duplicated: each row is evaluated on its own text, and identical rows get identical results.
- Other columns pass through, whatever their names. A column with the same name as an output column
  is overwritten.
- An empty input produces an empty output with the usual schema.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
