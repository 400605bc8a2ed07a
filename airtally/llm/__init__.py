"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column, plus an integer ``doc_id`` when they
match documents to each other or to labels. ``queries`` applies each operator to a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
