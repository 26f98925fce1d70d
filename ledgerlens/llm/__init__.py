"""Preparation of text corpora for language-model training, as Spark jobs over documents."""

import sys

from pyspark import cloudpickle

# Ship this package's code with its tasks, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
