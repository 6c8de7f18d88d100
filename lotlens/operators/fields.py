"""Split daily lines into their ``key=value`` fields.

A daily line looks like::

    date=202403180915,title=oak desk, link=/home/desks/auction-1000000001.htm, closingTimeText=closes in 9 mins, bidInfo=, priceInfo=$80.00;

Nothing is quoted, so a comma inside a title cuts it short and a title fragment
such as ``title=b`` can overwrite an earlier key. These rules are kept on
purpose: the reports have always been computed this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.columns import project_once
from lotlens.functions.text import col_, java_split, java_trim

FIELDS_TYPE = "array<struct<key:string,value:string>>"


def _pairs(line: Column) -> Column:
    """Every comma piece as a (key, value) struct, duplicates included."""
    trimmed = F.transform(java_split(line, ","), java_trim)
    pieces = F.transform(trimmed, lambda p: java_split(p, "="))
    return F.transform(pieces, lambda kv: F.struct(
        F.coalesce(java_trim(F.get(kv, 0)), F.lit("")).alias("key"),
        F.when(F.size(kv) == 2, java_trim(F.get(kv, 1))).otherwise(F.lit("")).alias("value"),
    ))


def _dedupe(pairs: Column) -> Column:
    """Distinct keys in order of first appearance, each with its last value.

    ``pairs`` must be a column reference, not an expression: it is read once per
    distinct key.
    """
    keys = F.array_distinct(F.transform(pairs, lambda kv: kv["key"]))
    return F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(pairs, lambda kv: kv["key"] == k), -1)["value"].alias("value"),
    ))


def with_fields(df: DataFrame, line: Column | str, out: str = "fields") -> DataFrame:
    """Add ``out``: the line's fields as ``array<struct<key, value>>``, distinct keys in
    order of first appearance, each holding the value of its last occurrence.

    The raw pairs are projected first so that the dedupe reads a stored value
    instead of re-splitting the line for every key. The result comes out of a
    one-row generator: a later filter on the fields (such as dropping malformed
    lines) then stays above it, instead of being pushed down with the whole
    split expression copied into its condition.
    """
    tmp = f"_{out}_pairs"
    pairs = df.withColumn(tmp, _pairs(col_(line)))
    return project_once(pairs, **{out: _dedupe(F.col(tmp))}).drop(tmp)


def field(fields: Column | str, key: str) -> Column:
    """The value of ``key`` in a fields array, null when the key is absent."""
    return F.try_element_at(F.filter(col_(fields), lambda kv: kv["key"] == F.lit(key)),
                            F.lit(1))["value"]


def has_field(fields: Column | str, key: str) -> Column:
    return F.exists(col_(fields), lambda kv: kv["key"] == F.lit(key))


def listing_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` to every line; one output row per input row."""
    return with_fields(lines, line_col, "fields")
