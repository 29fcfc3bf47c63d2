"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents or conversations;
``jobs`` applies them to a folder of tables.  Functions that run in Spark's
Python workers are shipped with the job, so executors need NumPy, pandas,
pyarrow, regex and xxhash, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
