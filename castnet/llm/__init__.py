"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- there is one output row per input row, including duplicate rows and null ids;
- null text is treated as an empty string, and an empty input gives an empty result;
- other input columns are ignored, regardless of their names.

`queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
