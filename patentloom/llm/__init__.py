"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation, tokenisation and sharding.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator
ignores all other columns regardless of their names, treats null text as empty, returns one row per input row
(including duplicates and rows with a null id) and returns no rows for empty input.

Documents are never truncated or skipped because of their length. Each is processed in full by a single worker in
roughly linear time, and that worker needs memory of a few tens of times the document's size.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
