"""Operators that turn a web crawl into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a ``url`` and an ``html``.
Texts are split into words on ASCII whitespace and are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
