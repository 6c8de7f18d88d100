"""Category path expressions.

A category path joins levels with ``|``: ``home-garden|tools|saws``. Reports cut
paths to their first level (main category) or to at most three levels; shorter
paths are left as they are, never padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.functions.text import SEP, SEP_RE, col_


def main_cat(cat: Column | str) -> Column:
    """The path up to, not including, its first ``|`` (the whole path when it has none)."""
    return F.substring_index(col_(cat), SEP, 1)


def three_level_cat(cat: Column | str) -> Column:
    """The path cut after its third level."""
    return F.substring_index(col_(cat), SEP, 3)


def depth(cat: Column | str) -> Column:
    """Number of levels; 0 for the empty path."""
    c = col_(cat)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, SEP_RE)))
