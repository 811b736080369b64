"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to the
tables in a data directory.
"""

from tripclock.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
