"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, these conventions apply:

- Null text is treated as an empty string, and input text is never truncated.
- Annotation operators add one struct column, named by ``output``, overwriting any existing
  column with that name. All other columns pass through, regardless of their names.
- Duplicate rows are preserved, and empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
