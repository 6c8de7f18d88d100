"""Column helpers that shape the plan Catalyst builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that later filters depend on, computed once per row.

    The columns come out of a one-row generator. A filter on them cannot be
    pushed below the generator, so Catalyst does not copy the expression into the
    filter condition and evaluate it a second time (or once per reference).
    """
    return df.select("*", F.inline(F.array(F.struct(
        *[c.alias(name) for name, c in columns.items()]))))
