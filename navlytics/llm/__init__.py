"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, vectors or pages; the module
``queries`` applies them to the tables of a folder.  Nothing outside this package uses it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
