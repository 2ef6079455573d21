"""Operators that prepare a text corpus for training language models.

All operators follow the same input conventions, applied by ``corpus.prepare_corpus``:

- ``doc_id`` is an integer that identifies the document. Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- A null ``text`` is treated as an empty string, and texts are never truncated.
- Other columns are ignored, regardless of name, unless an operator documents otherwise.
- An empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
