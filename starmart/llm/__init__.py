"""Operators that turn a raw crawl into LLM training data. The rest of the library does not depend on them.

All operators follow the same conventions. Texts are never truncated, and null text is treated as empty. Empty input
produces an empty result with the usual schema. Added columns overwrite existing columns of the same name, and
unrelated columns have no effect. Each docstring describes how nulls, ties and duplicate rows are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
