"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected. They are the
catalogue of what the library computes, one per report or audit, and the
building blocks of the jobs in :mod:`lotlens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.categories import main_cat
from lotlens.session import scratch_path, shared_dir

from lotlens.operators import auctions as A
from lotlens.operators import history as Hi
from lotlens.operators import listings as L
from lotlens.operators import reports as R
from lotlens.operators import series as S
from lotlens.operators import snapshots as Sn
from lotlens.operators.fields import listing_fields as _listing_fields
from lotlens.plans import jobs
from lotlens.sources import reports as Rp
from lotlens.sources import tables as T

#: Prefixes totalled by :func:`category_prefix_totals` unless others are given.
DEFAULT_PREFIXES = ["home-garden", "art", "art-deco", "computers", "nothing-here"]


# --- lines to listings -------------------------------------------------------

def listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily line with its key-value fields (unknown keys kept, last duplicate wins)."""
    return _listing_fields(T.daily_lines(spark, data_dir)).select("day_file", "line", "fields")


def parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing sightings of all parseable daily lines; malformed lines are skipped."""
    return L.parse_listings(T.daily_lines(spark, data_dir), on_error="skip")


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_listings(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines that cannot be parsed, with the first reason that applies."""
    return L.rejected_lines(T.daily_lines(spark, data_dir), keep=["day_file"])


def listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.listing_prices(T.daily_lines(spark, data_dir))


def bid_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.bid_flags(T.daily_lines(spark, data_dir))


def time_left_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.time_left_offsets(parsed_listings(spark, data_dir))


# --- projections and daily reports -------------------------------------------

def to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.to_transactions(parsed_listings(spark, data_dir))


def listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listing_categories(parsed_listings(spark, data_dir))


def listings_by_main_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listings_by_main_cat(listing_categories(spark, data_dir))


def transactions_by_main_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions_by_main_cat(to_transactions(spark, data_dir))


def transactions_by_3cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions_by_3cat(to_transactions(spark, data_dir))


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three daily reports over all daily lines; also written, with rejected lines, to a new folder."""
    out = scratch_path(spark, "reports")
    return jobs.run_daily_reports(T.daily_lines(spark, data_dir), out, f"{out}/_rejected", on_error="skip")


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between the two bid reports, both made in one pass over the listings."""
    return R.report_consistency_check(R.daily_reports(parsed_listings(spark, data_dir)))


def top_categories_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories_by_value(transactions_by_3cat(spark, data_dir), k=5)


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_band_histogram(to_transactions(spark, data_dir))


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_catalog(parsed_listings(spark, data_dir))


# --- auctions ------------------------------------------------------------------

def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedupe_listings(parsed_listings(spark, data_dir))


def auction_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.auction_lifecycle(parsed_listings(spark, data_dir))


def estimated_sales_by_close_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.estimated_sales_by_close_day(parsed_listings(spark, data_dir))


def new_auctions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_auctions_per_day(parsed_listings(spark, data_dir))


def distinct_auctions_by_main_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = parsed_listings(spark, data_dir)
    return A.distinct_auctions_by_main_cat(
        listings.select("id", "dayDate", main_cat("cat").alias("cat"), "bid"))


def approx_distinct_auctions_by_main_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_auctions_by_main_cat(listing_categories(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_price_quantiles(to_transactions(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_change_events(parsed_listings(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_activity(parsed_listings(spark, data_dir))


def top_bids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_bids_per_day(to_transactions(spark, data_dir), k=10)


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.title_term_counts(parsed_listings(spark, data_dir))


def _followed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_listings(T.followed_lines(spark, data_dir), on_error="skip")


def auction_close_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each followed auction had a bid when last seen open, and how long before its close that was."""
    return A.close_outcomes(_followed_listings(spark, data_dir))


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followed auctions that were moved to another category."""
    return A.category_moves(_followed_listings(spark, data_dir))


def relisted_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followed auctions that offer an unsold item again, with the old and the new price."""
    return A.relisted_auctions(_followed_listings(spark, data_dir))


# --- snapshots -----------------------------------------------------------------

def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.read_snapshots(T.snapshot_lines(spark, data_dir))


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped lines of all snapshots; also written to daily files, with a quarantine, in a new folder."""
    snapshots, out = T.snapshot_lines(spark, data_dir), scratch_path(spark, "daily")
    jobs.compact_snapshot_tree(snapshots, f"{out}/lines", f"{out}/quarantine")
    return Sn.compact_snapshots(snapshots)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.snapshot_quarantine(T.snapshot_lines(spark, data_dir))


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.daily_line_counts(T.snapshot_lines(spark, data_dir))


def snapshot_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.snapshot_gap_report(T.snapshot_lines(spark, data_dir), threshold_minutes=20)


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the 96 quarter-hour snapshots that arrived, for each category directory and day."""
    return Sn.snapshot_coverage(T.snapshot_lines(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.late_file_report(T.snapshot_lines(spark, data_dir), limit_minutes=60)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.redelivered_files(T.snapshot_lines(spark, data_dir))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.exact_duplicate_lines(T.daily_lines(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch merge (every delivery) against read-once ingest (first delivery of each path)."""
    return Sn.ingest_reconciliation(T.snapshot_lines(spark, data_dir))


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions shared by consecutive snapshots of a category, to see where the scraper missed some."""
    return Sn.snapshot_overlap(T.snapshot_lines(spark, data_dir))


def recover_misfiled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of misfiled snapshots for the day they were taken; also added to daily files in a new folder."""
    out = scratch_path(spark, "recovered")
    return jobs.recover_misfiled(T.snapshot_lines(spark, data_dir), f"{out}/lines", f"{out}/quarantine")


# --- reports and history -------------------------------------------------------

def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rp.read_reports(T.report_lines(spark, data_dir))


def report_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Rp.report_line_quarantine(T.report_lines(spark, data_dir))


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Hi.category_history(read_reports(spark, data_dir))


def last_n_days_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Hi.last_n_days(category_history(spark, data_dir), n=7)


def category_prefix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_reports(spark, data_dir).where(F.col("report") == "transactionsBy3Cat")
    return R.category_prefix_totals(rows, DEFAULT_PREFIXES)


# --- series --------------------------------------------------------------------

def series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return Hi.series_by_category(category_history(spark, data_dir))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.align_series(category_history(spark, data_dir))


def indexed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.indexed_series(align_series(spark, data_dir), "value")


def epoch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.epoch_series(category_history(spark, data_dir), "value")


def series_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_by_day(category_history(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_extent(category_history(spark, data_dir), "value")


def stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stack_offsets(align_series(spark, data_dir), "value")


def daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_shares(category_history(spark, data_dir), "value")


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.day_over_day_change(category_history(spark, data_dir))


def rolling_7day_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_7day_value(category_history(spark, data_dir))


def value_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.value_trend_fit(category_history(spark, data_dir))


# --- category trees ------------------------------------------------------------

def _three_level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, data_dir).where(F.col("report") == "transactionsBy3Cat")


# --- end to end ----------------------------------------------------------------

def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category history of listing counts from stored ``listingsByMainCat``
    reports: one row per category, days newest first, partial files added up."""
    h = Hi.category_history(read_reports(spark, data_dir), report="listingsByMainCat")
    return (h.groupBy("cat")
            .agg(F.sort_array(F.collect_list(F.struct("dayDate", "amount")), asc=False)
                 .alias("series")))
