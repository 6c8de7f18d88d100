"""Chart-ready shapes of category history (``cat, dayDate, amount, value``).

Stacked area, bar and stream charts need every category on the same days,
indexes for series and points, epoch timestamps, per-day records, baselines
and shares. Each shape is a grouping or a window over history; windows are
partitioned by category or by day, so their size is bounded by the number of
days or categories, never by the raw data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.dates import day_epoch_ms, parse_day

MEASURES = ("value", "amount")


def _measure(measure: str) -> Column:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    return F.col(measure).cast("double")


def align_series(history: DataFrame) -> DataFrame:
    """Every category on every observed day; missing rows and null values become 0.

    The sorted list of distinct days is a scalar subquery (its size is the number
    of days) exploded per distinct category, then joined back to history.
    """
    days = history.select(F.sort_array(F.collect_set("dayDate"))).scalar()
    grid = history.select("cat").distinct().select("cat", F.explode(days).alias("dayDate"))
    h = history.select("cat", "dayDate", "amount", "value", F.lit(True).alias("_seen"))
    return (grid.join(h, ["cat", "dayDate"], "left")
            .select("cat", "dayDate",
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"),
                    F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.col("_seen").isNull().alias("filled")))


def indexed_series(aligned: DataFrame, measure: str = "value") -> DataFrame:
    """Per category: ``key``, its 0-based ``series`` index, and points
    ``{key, series, x, y}`` ordered by the 0-based day index ``x``.

    Every category of an aligned history has every day, so a day's index is its place in the category's own
    sorted list. Only the distinct category names pass through one task, to be numbered.
    """
    names = aligned.select(F.col("cat").alias("key")).where(F.col("key").isNotNull()).distinct()
    numbered = names.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias("series"))
    lists = (aligned.groupBy(F.col("cat").alias("key"))
             .agg(F.array_sort(F.collect_list(F.struct("dayDate", _measure(measure).alias("y")))).alias("_days")))
    return lists.join(numbered, "key", "left").select("key", "series", F.transform("_days", lambda day, x: F.struct(
        F.col("key").alias("key"), F.col("series").alias("series"), x.alias("x"), day["y"].alias("y"))).alias("values"))


def epoch_series(history: DataFrame, measure: str = "value") -> DataFrame:
    """Per category: points ``(x = epoch ms of the day at 00:00 UTC, y)``, oldest first."""
    pts = (history.where(parse_day("dayDate").isNotNull())
           .select(F.col("cat").alias("key"), day_epoch_ms("dayDate").alias("x"),
                   _measure(measure).alias("y")))
    return (pts.groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("values")))


def series_by_day(history: DataFrame) -> DataFrame:
    """Per valid day (``yyyy-MM-dd``): the categories' (cat, amount, value), by cat."""
    d = parse_day("dayDate")
    return (history.where(d.isNotNull())
            .groupBy(F.date_format(d, "yyyy-MM-dd").alias("date"))
            .agg(F.array_sort(F.collect_list(F.struct("cat", "amount", "value")))
                 .alias("values")))


def series_extent(history: DataFrame, measure: str = "value") -> DataFrame:
    """First day, last day and the largest daily total of the measure (one row)."""
    daily = history.groupBy("dayDate").agg(F.sum(_measure(measure)).alias("_total"))
    return daily.agg(F.min("dayDate").alias("first_day"), F.max("dayDate").alias("last_day"),
                     F.max("_total").alias("max_total"))


def stack_offsets(aligned: DataFrame, measure: str = "value") -> DataFrame:
    """Baseline ``y0`` (sum of the day's earlier categories) and ``top = y0 + y``."""
    w = (Window.partitionBy("dayDate").orderBy("cat")
         .rowsBetween(Window.unboundedPreceding, -1))
    df = aligned.select("dayDate", "cat", _measure(measure).alias("y"))
    return (df.withColumn("y0", F.coalesce(F.sum("y").over(w), F.lit(0.0)))
            .withColumn("top", F.col("y0") + F.col("y")))


def daily_shares(history: DataFrame, measure: str = "value") -> DataFrame:
    """Each category's share of its day's total, rounded to 6 places."""
    y = _measure(measure)
    total = F.sum(F.coalesce(y, F.lit(0.0))).over(Window.partitionBy("dayDate"))
    share = F.when((total != 0) & y.isNotNull(), F.round(y / total, 6))
    return history.select("dayDate", "cat", share.alias("share"))


def day_over_day_change(history: DataFrame) -> DataFrame:
    """Change of amount and value since the category's previous reported day."""
    w = Window.partitionBy("cat").orderBy("dayDate")
    return history.select(
        "cat", "dayDate",
        F.lag("dayDate").over(w).alias("prev_day"),
        (F.col("amount") - F.lag("amount").over(w)).cast("bigint").alias("amount_change"),
        (F.col("value") - F.lag("value").over(w)).alias("value_change"),
    )


def rolling_7day_value(history: DataFrame, days: int = 7) -> DataFrame:
    """Amount and value over the ``days`` calendar days ending on each row's day."""
    u = F.unix_date(parse_day("dayDate"))
    w = Window.partitionBy("cat").orderBy("_u").rangeBetween(-(days - 1), 0)
    return (history.where(parse_day("dayDate").isNotNull()).withColumn("_u", u)
            .select("cat", "dayDate",
                    F.sum("amount").over(w).cast("bigint").alias("amount_7d"),
                    F.sum("value").over(w).alias("value_7d")))


def value_trend_fit(history: DataFrame) -> DataFrame:
    """Least-squares line of value over days since each category's first day.

    Uses the closed-form sums, so each category is one aggregation; ``r2`` is
    null when every value is equal. ``forecast`` is the line one day after the
    category's last day.
    """
    u = F.unix_date(parse_day("dayDate"))
    pts = (history.where(parse_day("dayDate").isNotNull() & F.col("value").isNotNull())
           .withColumn("_u", u)
           .withColumn("x", (F.col("_u") - F.min("_u").over(Window.partitionBy("cat")))
                       .cast("double"))
           .withColumn("y", F.col("value")))
    s = (pts.groupBy("cat")
         .agg(F.count(F.lit(1)).alias("n"), F.min("dayDate").alias("first_day"),
              F.max("dayDate").alias("last_day"), F.max("x").alias("_xl"),
              F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
              F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
              F.var_pop("y").alias("_vy"))
         .where(F.col("n") >= 2))
    slope = F.col("_cxy") / F.col("_vx")
    intercept = F.col("_my") - slope * F.col("_mx")
    r2 = F.when(F.col("_vy") > 0,
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return s.select("cat", "n", "first_day", "last_day", slope.alias("slope"),
                    intercept.alias("intercept"), r2.alias("r2"),
                    (intercept + slope * (F.col("_xl") + 1)).alias("forecast"))
