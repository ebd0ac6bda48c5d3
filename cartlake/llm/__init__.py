"""Operators that turn crawled pages and documents into a corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Null text is treated as an empty string, text
is never truncated, and empty input produces empty output. Reports ignore additional columns, and
filters pass them through unchanged regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
