"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface. The thin
jobs in :mod:`civicflow.llm.jobs` apply them to whole tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
