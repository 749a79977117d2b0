"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns pass
through unchanged, unless overwritten by an output column of the same name. Texts are never
truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
