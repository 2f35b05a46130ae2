"""Prepare a text corpus for language-model training: scans, filters, deduplication, search and mixing.

Every operator processes full texts without truncation, and a ``doc_id`` identifies one text. Each operator
documents how it handles nulls, empty texts and tables, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
