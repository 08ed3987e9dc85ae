"""Preparation of text corpora for language-model training.

Nothing else in Provender depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and the other libraries of the ``llm`` extra, but not Provender.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
