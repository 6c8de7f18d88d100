"""Category history: many stored daily reports added up per category and day.

History is built from the ``transactionsByMainCat`` reports already written,
not from listings, so a long history costs one pass over small report files.
Partial report files of one day add up. Money is summed as an exact decimal
and shown as a double, so the result does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.dates import parse_day

TX_BY_MAIN_CAT = "transactionsByMainCat"
HISTORY_COLUMNS = ["cat", "dayDate", "amount", "value"]


def exact_sum(col: str) -> F.Column:
    """Sum of a double column through DECIMAL(38,8); null when every value is null."""
    return F.try_sum(F.col(col).try_cast("decimal(38,8)")).cast("double")


def category_history(reports: DataFrame, report: str = TX_BY_MAIN_CAT) -> DataFrame:
    """``cat, dayDate, amount, value`` summed over every stored row of ``report``.

    Summing the result of split inputs again gives the result over the whole.
    """
    rows = reports.where(F.col("report") == report) if "report" in reports.columns else reports
    return (rows.groupBy("cat", "dayDate")
            .agg(F.sum("amount").cast("bigint").alias("amount"), exact_sum("value").alias("value"))
            .select(*HISTORY_COLUMNS))


def last_n_days(history: DataFrame, n: int = 7, as_of: str | None = None) -> DataFrame:
    """Rows whose day lies in ``(as_of - n days, as_of]``; invalid days are dropped.

    ``as_of`` (``yyyyMMdd``) defaults to the latest valid day in the input,
    evaluated as a scalar subquery inside the same plan.
    """
    d = parse_day("dayDate")
    valid = history.where(d.isNotNull())
    hi = parse_day(F.lit(as_of)) if as_of else valid.select(F.max(parse_day("dayDate"))).scalar()
    return valid.where((d > F.date_sub(hi, n)) & (d <= hi)).select(*history.columns)


def series_by_category(history: DataFrame) -> DataFrame:
    """One row per category: ``series`` of (dayDate, amount, value), newest day first.

    The list per category is bounded by the number of days in the history.
    """
    return (history.groupBy("cat")
            .agg(F.sort_array(F.collect_list(F.struct("dayDate", "amount", "value")),
                              asc=False).alias("series")))


def merge_history(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Replace every stored day present in ``update`` by the update's rows; keep the
    other days. Applying the same update twice gives the same history."""
    days = update.select("dayDate").distinct()
    kept = stored.join(days, stored.dayDate.eqNullSafe(days.dayDate), "left_anti")
    return kept.unionByName(update.select(*HISTORY_COLUMNS))
