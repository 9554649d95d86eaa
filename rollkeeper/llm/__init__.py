"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames: near-duplicate groups
(``simhash``), text quality (``quality``), secrets (``secrets``), subword
encoding (``pieces``), language (``language``), toxic spans (``toxicity``),
nearest neighbours (``neighbours``), chat records (``chat``), mergeable text
sketches (``sketches``), sequence packing (``packing``), periodic runs of words
(``runs``), benchmark items in documents (``contamination``) and hard negatives
(``hard_negatives``).  ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
