"""Operators that prepare a text corpus for training a language model.

They take DataFrames of documents with `doc_id` and `text` columns. Spark partitions, shuffles, joins and aggregates;
within a task, NumPy and Arrow process a few megabytes of text at a time. Nothing else in the library depends on this
package.

Spark does not validate that strings are UTF-8. All operators decode invalid bytes as U+FFFD, so a malformed document
does not fail the job. Text that an operator rewrites contains the replacement character, while text that is passed
through keeps its original bytes.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
