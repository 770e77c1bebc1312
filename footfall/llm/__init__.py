"""Text corpus preprocessing for language model training.

Operators take DataFrames and input column names. Added columns overwrite existing columns of the
same name, and all others pass through. Several operators trigger Spark jobs eagerly and store
intermediate tables under ``spark.checkpoint.dir``, so executor loss only causes task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
