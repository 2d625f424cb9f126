"""Preparing text corpora for training language models, on Spark.

Each module holds one operator and the job that applies it to the tables of a folder
(``documents``, ``embeddings``, ``conversations``).  Nothing else in the library imports
this package.
"""

from sys import modules

from pyspark import cloudpickle

# Functions of this package travel with their tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(modules[__name__])
