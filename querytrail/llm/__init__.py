"""Operators that prepare a text corpus for language-model training.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. An operator may scan its input more than
once, so pass a materialized table or an equally cheap, deterministic DataFrame. Intermediate results are written to
``spark.checkpoint.dir``.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
