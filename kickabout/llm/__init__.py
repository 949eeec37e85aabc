"""Operators that turn a corpus of documents into training data for language models.

Each module implements one operator, or part of one, as DataFrame transformations; ``queries``
applies them to a directory of tables. Nothing else in the library depends on this package.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- A null source or language is treated as a distinct value.
- Rows with null or duplicate ids are processed normally, and identical rows get identical results.
- An empty table produces an empty result with the usual schema.
- Only the named input columns are read, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
