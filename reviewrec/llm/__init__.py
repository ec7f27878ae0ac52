"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and returns one: near-duplicate detection
on texts and embeddings, tokenising, token counts, personal data, language
identification, source mixing, chat formatting, exact vector search and
training-order shards. ``queries`` applies them to the tables of a data
directory.

Functions that run in Python workers are shipped by value, so an application
can import this package from any folder without installing it on the workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
