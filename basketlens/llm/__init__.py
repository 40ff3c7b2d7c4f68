"""Operators for building language-model training data from a document corpus.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin job of ``(spark, root)`` that applies it to a folder of tables.  The
Python that runs inside tasks is shipped with the job, so workers need numpy,
pyarrow and the tokenizer library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
