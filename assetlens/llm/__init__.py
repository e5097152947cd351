"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, tokenizing and chat formatting as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
