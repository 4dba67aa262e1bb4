"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, reads whole texts and whole
tables, and keeps its own ``run_<name>(spark, folder)`` job that applies it to
the corpus tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
