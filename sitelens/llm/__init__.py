"""Operators for preparing text corpora for language-model training.

Their Python functions are shipped to the workers by value, so workers need no
installed copy of the package.
"""

import sys

from sitelens.session import pickle_by_value

pickle_by_value(sys.modules[__name__])
