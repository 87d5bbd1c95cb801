"""Preparing text corpora for training language models, as Spark jobs.

Every module holds one operator over a table of documents (``doc_id, text, lang,
source, n_chars``) or of vectors, with a general function of DataFrames and a
``*_job(spark, root)`` that applies it to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
