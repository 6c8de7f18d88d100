"""Per-auction views of listing sightings.

The same auction is seen in many snapshots. These operators pick one sighting
per auction (or per auction and day), follow an auction over time, and count
distinct auctions.

Choosing a row per key is an aggregation, not a sort: every sighting gets a
preference key, and ``min(struct(key, row))`` keeps the preferred one. The
aggregation has a map-side partial step, so an auction or day holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.categories import depth, main_cat
from lotlens.functions.dates import epoch_ms_to_day, truncate_to_hour, utc_hour
from lotlens.operators.listings import LISTING_COLUMNS


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def preference_key(observed_first: bool = False) -> list[Column]:
    """Fields whose ascending order puts the preferred sighting first.

    Preferred: the latest ``observedAt``; then a bid; then the higher price; then
    the later closing time; then the smallest title, cat, link and closing text
    by code point, nulls last. With ``observed_first`` the earliest observation
    comes first instead and the remaining fields break ties the same way.
    """
    micros = F.unix_micros(F.col("observedAt"))
    return [
        micros if observed_first else -micros,
        ~F.col("bid"),
        -F.col("priceInfo"),
        -F.col("closingDate"),
        *_nulls_last("title"), *_nulls_last("cat"), *_nulls_last("link"),
        *_nulls_last("closingTimeText"),
    ]


def _ranked(key: list[Column], columns: list[str]) -> Column:
    fields = [k.alias(f"_k{i}") for i, k in enumerate(key)]
    return F.struct(*fields, F.struct(*columns).alias("row"))


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One sighting per (dayDate, id), a null day included: the latest observed,
    ties broken by :func:`preference_key`. Exact repeats collapse to one."""
    picked = (listings.groupBy("dayDate", "id")
              .agg(F.min(_ranked(preference_key(), LISTING_COLUMNS)).alias("_p")))
    return picked.select("_p.row.*")


def auction_lifecycle(listings: DataFrame) -> DataFrame:
    """One row per auction over all its timed sightings: first and last seen, the
    prices then, sightings, days, whether it ever had a bid, its main category
    and closing time at the last sighting. At equal times the preferred sighting
    counts as the later one."""
    wanted = ["observedAt", "priceInfo", "cat", "closingDate"]
    ranked = _ranked(preference_key(), wanted)
    agg = (listings.where(F.col("observedAt").isNotNull())
           .groupBy("id")
           .agg(F.min(ranked).alias("_last"), F.max(ranked).alias("_first"),
                F.count(F.lit(1)).alias("sightings"),
                F.count_distinct("dayDate").alias("days"),
                F.max("bid").alias("ever_bid")))
    return agg.select(
        "id",
        F.col("_first.row.observedAt").alias("first_seen"),
        F.col("_last.row.observedAt").alias("last_seen"),
        "sightings", "days",
        F.col("_first.row.priceInfo").alias("first_price"),
        F.col("_last.row.priceInfo").alias("last_price"),
        "ever_bid",
        main_cat(F.col("_last.row.cat")).alias("main_cat"),
        F.col("_last.row.closingDate").alias("closing_ms"),
    )


def last_sightings(listings: DataFrame) -> DataFrame:
    """Each auction's last timed sighting (ties go to the preferred row)."""
    return (listings.where(F.col("observedAt").isNotNull())
            .groupBy("id").agg(F.min(_ranked(preference_key(), LISTING_COLUMNS)).alias("_p"))
            .select("_p.row.*"))


def close_outcomes(listings: DataFrame) -> DataFrame:
    """Each auction at its last sighting before closing: ``id, last_seen, closing_ms, had_bid, delay_secs``.

    A sighting counts when it was observed before the closing time that it gives. An auction
    without one (only seen closed, days ahead or without a time) has nulls. ``delay_secs`` tells how
    much bidding time the sighting missed, and so how far a sales estimate can be trusted.
    """
    before_close = F.unix_millis("observedAt") < F.col("closingDate")
    ranked = _ranked(preference_key(), ["observedAt", "closingDate", "bid"])
    last = F.col("_last.row")
    return (listings.groupBy("id").agg(F.min(F.when(before_close, ranked)).alias("_last"))
            .select("id", last["observedAt"].alias("last_seen"), last["closingDate"].alias("closing_ms"),
                    last["bid"].alias("had_bid"),
                    F.floor((last["closingDate"] - F.unix_millis(last["observedAt"])) / 1000)
                    .cast("bigint").alias("delay_secs")))


def category_moves(listings: DataFrame) -> DataFrame:
    """Auctions seen under more than one category path: ``id, first_cat, last_cat``.

    Only timed sightings count. One that moved away and back is listed with equal paths.
    """
    ranked = _ranked(preference_key(), ["cat"])
    return (listings.where(F.col("observedAt").isNotNull()).groupBy("id")
            .agg(F.max(ranked).alias("_first"), F.min(ranked).alias("_last"),
                 (F.min("cat") != F.max("cat")).alias("_moved"))
            .where("_moved")
            .select("id", F.col("_first.row.cat").alias("first_cat"), F.col("_last.row.cat").alias("last_cat")))


def relisted_auctions(listings: DataFrame) -> DataFrame:
    """Auctions that offer again what an earlier one did not sell, with both prices.

    The earlier auction never had a bid, was last seen before this one was first seen, and then had the
    category and title that this one starts with. Of several, the one seen latest counts.

    Every auction is an offer when it ends unsold and a candidate when it starts. The latest offer before a
    candidate is either in the candidate's own hour or the latest of an earlier hour. So the windows run over
    the events of one hour and over the hours of one title, and a title that everyone uses is split.
    """
    wanted = ["observedAt", "cat", "title", "priceInfo"]
    ranked = _ranked(preference_key(), wanted)
    auctions = (listings.where(F.col("observedAt").isNotNull()).groupBy("id")
                .agg(F.max(ranked).alias("_first"), F.min(ranked).alias("_last"), F.max("bid").alias("sold")))

    def event(seen: str, is_offer: bool) -> Column:
        row = F.col(f"{seen}.row")
        return F.struct(row["cat"].alias("cat"), row["title"].alias("title"), row["observedAt"].alias("at"),
                        F.lit(is_offer).alias("is_offer"), row["priceInfo"].alias("price"))

    events = (auctions.select("id", "sold", F.inline(F.array(event("_first", False), event("_last", True))))
              .where((F.col("title") != "") & ~(F.col("is_offer") & F.col("sold")))
              .withColumn("hour", truncate_to_hour("at")))
    offer = F.max(F.when(F.col("is_offer"), F.struct("at", "id", "price")))
    item = ["cat", "title"]
    # At equal times candidates come first: an offer must be strictly earlier.
    in_hour = Window.partitionBy(*item, "hour").orderBy("at", "is_offer") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours_before = Window.partitionBy(*item).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*item, "hour").agg(offer.alias("_offer"))
               .select(*item, "hour", F.max("_offer").over(hours_before).alias("_carried")))
    found = (events.withColumn("_near", offer.over(in_hour)).where(~F.col("is_offer"))
             .join(carried, [*item, "hour"])
             .withColumn("_offer", F.coalesce("_near", "_carried")).where(F.col("_offer").isNotNull()))
    return found.select("id", F.col("_offer.id").alias("earlier_id"), F.col("_offer.at").alias("earlier_seen"),
                        F.col("at").alias("relisted_at"), F.col("_offer.price").alias("earlier_price"), "price")


def estimated_sales_by_close_day(listings: DataFrame) -> DataFrame:
    """Auctions whose last sighting shows a bid, counted and valued per UTC closing
    day and main category of that sighting."""
    last = last_sightings(listings).where(F.col("bid"))
    return (last.groupBy(epoch_ms_to_day("closingDate").alias("close_day"),
                         main_cat("cat").alias("cat"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("priceInfo").cast("double").alias("value")))


def new_auctions_per_day(listings: DataFrame) -> DataFrame:
    """Auctions counted on the day and main category of their first timed sighting."""
    first = (listings.where(F.col("observedAt").isNotNull())
             .groupBy("id")
             .agg(F.min(_ranked(preference_key(observed_first=True), ["dayDate", "cat"]))
                  .alias("_p")))
    return (first.groupBy(F.col("_p.row.dayDate").alias("dayDate"),
                          main_cat(F.col("_p.row.cat")).alias("cat"))
            .agg(F.count(F.lit(1)).alias("new_auctions")))


def distinct_auctions_by_main_cat(categories_with_bid: DataFrame) -> DataFrame:
    """Distinct auctions and distinct auctions with a bid per (dayDate, main category).

    Input columns: ``id, dayDate, cat, bid``. Sightings are first reduced to one
    row per auction and group, so repeats never add.
    """
    per_auction = (categories_with_bid.groupBy("dayDate", "cat", "id")
                   .agg(F.max("bid").alias("any_bid")))
    return (per_auction.groupBy("dayDate", "cat")
            .agg(F.count(F.lit(1)).alias("auctions"),
                 F.count(F.when(F.col("any_bid"), F.lit(1))).alias("bid_auctions"))
            .withColumn("bid_rate",
                        F.round(F.col("bid_auctions") / F.col("auctions"), 6)))


def approx_distinct_auctions_by_main_cat(categories: DataFrame,
                                         log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct auctions per (dayDate, main category).

    With 2**14 registers the standard error is below 1%, and small groups are
    counted exactly. The sketch is built map-side, so each task ships one small
    register array per group instead of the ids.
    """
    return (categories.groupBy("dayDate", "cat")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(log_registers))).cast("double").alias("auctions_est")))


def approx_price_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile bid price per main category.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col("priceInfo").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (transactions.groupBy(F.col("mainCat").alias("cat"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cat", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def price_change_events(listings: DataFrame) -> DataFrame:
    """Every price change between consecutive timed sightings of an auction.

    Sightings are ordered by time, then price. Repeats of the same (time, price)
    cannot create or hide a change, so they are collapsed first; what remains
    per auction is bounded by its number of distinct observation times, which
    keeps the per-auction window small even for a very busy auction.
    """
    points = (listings.where(F.col("observedAt").isNotNull())
              .select("id", "observedAt", "priceInfo").distinct())
    w = Window.partitionBy("id").orderBy("observedAt", "priceInfo")
    pairs = points.select(
        "id",
        F.lag("observedAt").over(w).alias("prev_seen"),
        F.col("observedAt").alias("seen"),
        F.lag("priceInfo").over(w).alias("prev_price"),
        F.col("priceInfo").alias("price"),
    )
    return (pairs.where(F.col("prev_seen").isNotNull()
                        & ~F.col("prev_price").eqNullSafe(F.col("price")))
            .withColumn("change", (F.col("price") - F.col("prev_price")).cast("decimal(18,2)")))


def hourly_activity(listings: DataFrame) -> DataFrame:
    """Sightings and bid sightings per UTC hour of day and main category."""
    return (listings.where(F.col("observedAt").isNotNull())
            .groupBy(utc_hour("observedAt").alias("hour"), main_cat("cat").alias("cat"))
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count(F.when(F.col("bid"), F.lit(1))).alias("bid_sightings")))


def top_bids_per_day(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` auctions with the highest bid price per day (ties by id).

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per day.
    """
    per_auction = (transactions.where(F.col("dayDate").isNotNull())
                   .groupBy("dayDate", "id").agg(F.max("priceInfo").alias("price")))
    w = Window.partitionBy("dayDate").orderBy(F.col("price").desc_nulls_last(), F.col("id"))
    return (per_auction.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("dayDate", "rank", "id", "price"))


#: A term is a run of Unicode letters and decimal digits.
TERM_SPLIT_RE = r"[^\p{L}\p{Nd}]+"


def title_term_counts(listings: DataFrame, min_length: int = 2) -> DataFrame:
    """Distinct auctions using each lower-cased title word, per main category."""
    terms = (listings.where(F.col("title").isNotNull())
             .select("id", main_cat("cat").alias("cat"),
                     F.explode(F.split(F.lower("title"), TERM_SPLIT_RE)).alias("term"))
             .where(F.length("term") >= min_length))
    per_auction = terms.select("cat", "term", "id").distinct()
    return per_auction.groupBy("cat", "term").agg(F.count(F.lit(1)).alias("auctions"))


def category_catalog(listings: DataFrame) -> DataFrame:
    """Every category path seen: depth, first and last day, sightings and auctions."""
    return (listings.groupBy("cat")
            .agg(F.min("dayDate").alias("first_day"), F.max("dayDate").alias("last_day"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("id").alias("auctions"))
            .select("cat", depth("cat").alias("depth"), "first_day", "last_day",
                    "sightings", "auctions"))
