"""Operators that turn a corpus of documents into training data for language models. See this package's README.md."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only dependencies such as numpy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
