"""String expressions with the semantics of the scraper's Java tooling.

Lines are plain ``key=value`` text without quoting or escaping, split the way
Java's ``String.split`` and ``String.trim`` do it. Spark's own ``split`` keeps
trailing empty strings and ``trim`` only removes blanks, so both are rebuilt
here from built-in expressions; everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Java's ``String.trim`` removes: everything up to U+0020.
_TRIMMED = "".join(map(chr, range(0x21)))

#: The category separator in paths such as ``home-garden|tools|saws``.
SEP = "|"
SEP_RE = r"\|"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (blanks, tabs, controls)."""
    return F.btrim(col_(c), F.lit(_TRIMMED))


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a single literal character, dropping trailing empty strings.

    An empty input gives ``['']``; an input made only of separators gives ``[]``.
    """
    c = col_(c)
    sep_re = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_re)))


def remove_digit_group_commas(c: Column | str) -> Column:
    """Drop every comma that sits between two digits (``1,250.00`` -> ``1250.00``)."""
    return F.regexp_replace(col_(c), r"(?<=[0-9]),(?=[0-9])", "")


def first_number(c: Column | str, pattern: str) -> Column:
    """The leading digits of the first match of ``pattern``, as a long, else null."""
    return _leading_long(F.regexp_extract(col_(c), f"({pattern})", 1))


def _leading_long(match: Column) -> Column:
    digits = F.regexp_extract(match, r"^[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))


def sum_of_matches(c: Column | str, pattern: str) -> Column:
    """Sum of the leading numbers of every match of ``pattern`` (0 when none)."""
    matches = F.regexp_extract_all(col_(c), F.lit(f"({pattern})"), F.lit(1))
    return F.aggregate(
        matches, F.lit(0).cast("bigint"),
        lambda acc, m: acc + F.coalesce(_leading_long(m), F.lit(0).cast("bigint")))
