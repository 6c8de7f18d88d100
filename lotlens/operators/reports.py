"""Daily reports over listing sightings.

Three named reports are produced per day:

* ``listingsByMainCat``      sightings per day and main category
* ``transactionsByMainCat``  bid sightings and their price sum per day and main category
* ``transactionsBy3Cat``     the same per category cut to three levels

A "transaction" is a sighting that shows a bid, not a confirmed sale. Every
repeat sighting counts and zero prices count. Money is summed as an exact
decimal and shown as a double. Each report is one aggregation whose partial
(map-side) step runs before the shuffle, so a hot category only moves one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.categories import main_cat, three_level_cat
from lotlens.operators.history import exact_sum

REPORT_NAMES = ("listingsByMainCat", "transactionsByMainCat", "transactionsBy3Cat")
REPORT_COLUMNS = ["report", "dayDate", "cat", "amount", "value"]


def to_transactions(listings: DataFrame) -> DataFrame:
    """Sightings with a bid, with their main and three-level categories."""
    return listings.where(F.col("bid")).select(
        "id", "dayDate",
        main_cat("cat").alias("mainCat"),
        three_level_cat("cat").alias("threeLevelCat"),
        "priceInfo",
    )


def listing_categories(listings: DataFrame) -> DataFrame:
    """Every sighting as ``id, dayDate`` and its main category ``cat``."""
    return listings.select("id", "dayDate", main_cat("cat").alias("cat"))


def _money_sum(col: str = "priceInfo") -> F.Column:
    return F.sum(col).cast("double").alias("value")


def listings_by_main_cat(categories: DataFrame) -> DataFrame:
    """Sightings per (dayDate, main category); a null day is its own group."""
    return (categories.groupBy("dayDate", "cat")
            .agg(F.count(F.lit(1)).alias("amount")))


def transactions_by_main_cat(transactions: DataFrame) -> DataFrame:
    """Bid sightings and their exact price sum per (dayDate, main category)."""
    return (transactions.groupBy("dayDate", F.col("mainCat").alias("cat"))
            .agg(F.count(F.lit(1)).alias("amount"), _money_sum()))


def transactions_by_3cat(transactions: DataFrame) -> DataFrame:
    """Bid sightings and price sum per (dayDate, category cut to three levels)."""
    return (transactions.groupBy("dayDate", F.col("threeLevelCat").alias("cat"))
            .agg(F.count(F.lit(1)).alias("amount"), _money_sum()))


def daily_reports(listings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All three reports as one table ``report, dayDate, cat, amount, value``.

    ``by`` names further columns that the rows are kept apart by; they come first.

    The listings are scanned once: each sighting is expanded to at most three
    (report, cat) keys and a single aggregation computes every report.
    """
    keys = F.array(
        F.struct(F.lit(REPORT_NAMES[0]).alias("report"), main_cat("cat").alias("cat")),
        F.struct(F.lit(REPORT_NAMES[1]).alias("report"), main_cat("cat").alias("cat")),
        F.struct(F.lit(REPORT_NAMES[2]).alias("report"), three_level_cat("cat").alias("cat")),
    )
    keys = F.when(F.col("bid"), keys).otherwise(F.slice(keys, 1, 1))
    exploded = listings.select(*by, "dayDate", "priceInfo", F.inline(keys))
    return (exploded.groupBy(*by, "report", "dayDate", "cat")
            .agg(F.count(F.lit(1)).alias("amount"),
                 F.when(F.col("report") != REPORT_NAMES[0], F.sum("priceInfo"))
                 .cast("double").alias("value"))
            .select(*by, *REPORT_COLUMNS))


def report_consistency_check(reports: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days and main categories where the three-level report, rolled up, disagrees
    with the main-category report. Empty on correct reports.

    ``reports`` is laid out as :func:`daily_reports` returns it; both sides are summed in one aggregation.
    """
    def total(report: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("report") == report, F.col(column))), F.lit(0))

    sides = {"main": REPORT_NAMES[1], "3cat": REPORT_NAMES[2]}
    out = (reports.where(F.col("report").isin(*sides.values()))
           .groupBy("dayDate", main_cat("cat").alias("cat"))
           .agg(*[total(report, "amount").cast("bigint").alias(f"amount_{side}") for side, report in sides.items()],
                *[total(report, "value").cast("double").alias(f"value_{side}") for side, report in sides.items()]))
    return (out.where((F.col("amount_3cat") != F.col("amount_main"))
                      | (F.abs(F.col("value_3cat") - F.col("value_main")) > tolerance))
            .select("dayDate", "cat", "amount_3cat", "value_3cat", "amount_main", "value_main"))


def top_categories_by_value(by_3cat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` three-level categories with the highest bid value on each day."""
    from pyspark.sql import Window
    w = Window.partitionBy("dayDate").orderBy(
        F.col("value").desc_nulls_last(), F.col("amount").desc(), F.col("cat").asc())
    return (by_3cat.where(F.col("dayDate").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("dayDate", "rank", "cat", "amount", "value"))


def category_prefix_totals(report: DataFrame, prefixes: DataFrame | list[str]) -> DataFrame:
    """Total amount and value of report rows whose category starts with each prefix.

    Matching is by characters, not levels: ``art`` also matches ``art-deco|x``. ``prefixes`` is a list or a table with a
    column ``prefix``, of any length. Every category is cut to the lengths that prefixes have, and these beginnings are
    joined with the prefixes, so the plan stays the same however many there are.
    """
    if isinstance(prefixes, list):
        prefixes = report.sparkSession.createDataFrame([(p,) for p in prefixes], "prefix string")
    prefixes = prefixes.select("prefix").where(F.col("prefix").isNotNull()).distinct()
    lengths = prefixes.select(F.collect_set(F.length("prefix"))).scalar()
    by_cat = report.groupBy("cat").agg(F.sum("amount").alias("amount"), exact_sum("value").alias("value"))
    begins = (by_cat.withColumn("_length", F.explode(lengths)).where(F.length("cat") >= F.col("_length"))
              .groupBy(F.substring(F.col("cat"), F.lit(1), F.col("_length")).alias("prefix"))
              .agg(F.sum("amount").alias("amount"), exact_sum("value").alias("value")))
    return prefixes.join(begins, "prefix", "left").select(
        "prefix", F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"),
        F.coalesce("value", F.lit(0.0)).alias("value"))


def price_band(price: F.Column) -> F.Column:
    """Price band label: 0-1, 1-10, 10-100, 100-1000, 1000+ (lower bounds inclusive)."""
    return (F.when(price < 1, "0-1").when(price < 10, "1-10").when(price < 100, "10-100")
            .when(price < 1000, "100-1000").otherwise("1000+"))


def price_band_histogram(transactions: DataFrame) -> DataFrame:
    """Bid sightings and value per main category and price band."""
    return (transactions.groupBy(F.col("mainCat").alias("cat"),
                                 price_band(F.col("priceInfo")).alias("band"))
            .agg(F.count(F.lit(1)).alias("sightings"), _money_sum()))
