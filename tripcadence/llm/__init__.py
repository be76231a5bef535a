"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, tokenising and packing.

Nothing else in the library depends on this package.
"""

from tripcadence.operators.blocks import register_pickle_by_value

register_pickle_by_value(__name__)
