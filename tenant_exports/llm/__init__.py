"""Preparation of text corpora for training language models, as Spark jobs.

Nothing else in the library depends on this subpackage.  Every operator takes
DataFrames and returns DataFrames; :mod:`tenant_exports.llm.queries` runs each
one over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions themselves, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
