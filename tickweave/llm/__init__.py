"""Operators for preparing language-model training text on Spark.

Each module holds one operator as functions from DataFrame to DataFrame:
classifiers (``toxicity``, ``quality_classifier``, ``quality_rules``),
tokenizers (``token_counts``, ``byte_bpe``), duplicate removal
(``line_dedup``, ``simhash``, ``suffix_dedup``), benchmark decontamination,
URL lists, language-model scoring, spelling variants and clusters of
embeddings (``centroids``).  ``queries`` applies them to stored tables.

Functions that run in Python workers are pickled by value, so executors need
numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
