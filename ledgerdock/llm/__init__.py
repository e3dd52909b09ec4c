"""Prepare training data for language models: clean, deduplicate and pack a corpus.

All operators follow these conventions:

- Input column names are passed as arguments. Operators that annotate or transform rows return
  one row per input row and preserve all its columns; an output column replaces an input column
  of the same name.
- IDs are only used to label results. Rows with null or duplicate IDs are evaluated on their own
  content.
- Texts of any length are processed without truncation, and empty input produces empty output.
- Intermediate results are written under `spark.checkpoint.dir`, so jobs tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
