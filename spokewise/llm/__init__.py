"""Training-corpus operators: filtering, deduplication, mixing, tokens and search.

What runs inside tasks is sent along with the job, so executors need numpy,
pandas, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
