"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. ``jobs`` applies each operator to its default input table.

All operators handle edge cases consistently. They read only the specified columns, so other columns
may have any name. Ids are passed through and may be null or duplicated; every input row is treated
as a separate document. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
