"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to the corpus tables. Operators take
and return DataFrames, cover every row and every whole text, and keep state only in tables below
the session's ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with their code, so the cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
