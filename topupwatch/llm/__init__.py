"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Spark handles partitioning, shuffles
and joins; within a task, text is processed as Arrow and NumPy arrays in chunks of about a megabyte.
Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor loses no data.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors don't need this package. They still need NumPy, Arrow, zstandard and tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
