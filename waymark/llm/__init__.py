"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: deduplication of documents,
lines and long passages, quality and URL filters, source mixing, sharding,
tokenising, fingerprints and vector search. ``queries`` applies each of them to
the stored tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
