"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Each operator takes a DataFrame and returns it with additional columns. An output column replaces an input column of
the same name; all others pass through regardless of name. Null text is treated as empty, and invalid UTF-8 bytes are
decoded as U+FFFD. Text is never truncated, and an empty input yields an empty DataFrame with the same columns.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
# Code that runs in tasks must therefore not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
