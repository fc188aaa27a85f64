"""Operators that prepare text corpora for training language models.

Operators read documents from the ``doc_id`` and ``text`` columns, plus ``lang`` and ``source``
where documented. Other columns may have any name. When an operator passes them through, its output
columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
