"""Preparation of text corpora for language-model training.

Each module is one operator over a table of texts, pages or conversations; ``queries`` applies
them to the tables of a folder. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this subpackage with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
