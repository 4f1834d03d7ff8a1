"""Training-data operators: filtering, deduplication, encoding, packing and archives of text corpora.

Functions of this package that run in tasks are shipped by value, so the
executors need only NumPy, PyArrow and the tokenizers library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
