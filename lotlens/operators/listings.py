"""Daily lines to typed listing sightings.

The parse is one set of column expressions over the whole table: fields are
split once per line, each wanted key is looked up, and the typed columns are
derived from those values. A line that cannot become a listing is either a job
failure (the default, so bad input is never silently lost) or, with
``on_error="skip"``, left out here and listed by :func:`rejected_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.dates import parse_stamp
from lotlens.functions.text import (SEP, first_number, java_split, java_trim,
                                    remove_digit_group_commas, sum_of_matches)
from lotlens.operators.fields import field, has_field, with_fields

#: Output columns of a listing sighting, in order.
LISTING_COLUMNS = ["id", "dayDate", "title", "cat", "link", "bid", "priceInfo",
                   "closingDate", "closingTimeText", "observedAt"]

#: Money is the first ``digits.two digits`` in the price text.
MONEY_RE = r"\d+\.\d{2}"
#: Closing-time rule used by the reports: the first seconds figure wins, else minutes.
FIRST_SECONDS_RE = r"\d+\s*sec"
FIRST_MINUTES_RE = r"\d+\s*min"
#: Additive closing-time rule: one blank between number and unit, all matches summed.
ADD_SECONDS_RE = r"\d+ secs"
ADD_MINUTES_RE = r"\d+ min"
ADD_HOURS_RE = r"\d+ hour"

#: Rejection reasons in the order they are tested.
REASONS = ["blank", "no_link", "no_price", "no_closing_text", "bad_date", "bad_link"]


def money(text: Column) -> Column:
    """First money amount in ``text`` as DECIMAL(18,2); 0 when there is none."""
    m = F.regexp_extract(text, f"({MONEY_RE})", 1)
    return (F.when(m != "", m.try_cast("decimal(18,2)"))
            .otherwise(F.lit(0).cast("decimal(18,2)")))


def first_rule_seconds(text: Column) -> Column:
    """Seconds from the first ``N sec`` figure, else 60 x the first ``N min``, else 0."""
    return F.coalesce(first_number(text, FIRST_SECONDS_RE),
                      F.lit(60) * first_number(text, FIRST_MINUTES_RE),
                      F.lit(0).cast("bigint"))


def additive_seconds(text: Column) -> Column:
    """Sum of every ``N secs``, ``N min`` (x60) and ``N hour`` (x3600) figure."""
    return (sum_of_matches(text, ADD_SECONDS_RE)
            + F.lit(60) * sum_of_matches(text, ADD_MINUTES_RE)
            + F.lit(3600) * sum_of_matches(text, ADD_HOURS_RE))


def _with_values(lines: DataFrame, line_col: str) -> DataFrame:
    """Attach the raw field values each later step needs, plus ``reason``."""
    df = with_fields(lines, line_col, "_f")
    df = df.select(
        "*",
        has_field("_f", "date").alias("_has_date"),
        field("_f", "date").alias("_date"),
        field("_f", "title").alias("_title"),
        field("_f", "link").alias("_link"),
        field("_f", "closingTimeText").alias("_ctt"),
        field("_f", "bidInfo").alias("_bid"),
        field("_f", "priceInfo").alias("_price"),
    ).drop("_f")
    observed = parse_stamp(F.col("_date"))
    reason = (F.when(java_trim(F.col(line_col)) == "", F.lit("blank"))
              .when(F.col("_link").isNull(), F.lit("no_link"))
              .when(F.col("_price").isNull(), F.lit("no_price"))
              .when(F.col("_ctt").isNull(), F.lit("no_closing_text"))
              .when(F.col("_has_date") & observed.isNull(), F.lit("bad_date"))
              .when(~F.col("_link").contains("/"), F.lit("bad_link")))
    return df.select("*", observed.alias("_observed"), reason.alias("reason"))


def _keep(df: DataFrame, on_error: str, line_col: str) -> DataFrame:
    if on_error == "skip":
        return df.where(F.col("reason").isNull())
    if on_error == "fail":
        # The check sits in a filter so that column pruning cannot drop it.
        return df.where(F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed listing line ("), F.col("reason"),
                                   F.lit("): "), F.col(line_col)))).otherwise(F.lit(True)))
    raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")


def _typed(df: DataFrame) -> list[Column]:
    link_parts = java_split(F.col("_link"), "/")
    n = F.size(link_parts)
    last = F.get(link_parts, n - 1)
    observed = F.col("_observed")
    return [
        F.replace(F.replace(last, F.lit(".htm"), F.lit("")), F.lit("auction-"), F.lit(""))
        .alias("id"),
        F.when(observed.isNotNull(), F.substring(F.col("_date"), 1, 8)).alias("dayDate"),
        F.col("_title").alias("title"),
        F.when(n > 2, F.array_join(F.slice(link_parts, 2, F.greatest(n - 2, F.lit(1))), SEP))
        .otherwise(F.lit("")).alias("cat"),
        F.col("_link").alias("link"),
        (~F.col("_bid").eqNullSafe(F.lit(""))).alias("bid"),
        money(F.col("_price")).alias("priceInfo"),
        (F.unix_millis(observed) + F.lit(1000) * first_rule_seconds(F.col("_ctt")))
        .alias("closingDate"),
        F.col("_ctt").alias("closingTimeText"),
        observed.alias("observedAt"),
    ]


def parse_listings(lines: DataFrame, on_error: str = "fail", line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Typed listing sightings, one per parseable line (repeats kept).

    ``keep`` names input columns to carry along in front of the listing columns.
    """
    df = _keep(_with_values(lines, line_col), on_error, line_col)
    return df.select(*(keep or []), *_typed(df))


def parse_or_reject(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per line: a listing, or the line itself with the ``reason`` why it cannot be parsed.

    This gives :func:`parse_listings` and :func:`rejected_lines` in one pass: ``reason`` and the line are null for a
    listing.
    """
    df = _with_values(lines, line_col)
    return df.select(*(keep or []), F.when(F.col("reason").isNotNull(), F.col(line_col)).alias(line_col), "reason",
                     *_typed(df))


def rejected_lines(lines: DataFrame, line_col: str = "line",
                   keep: list[str] | None = None) -> DataFrame:
    """Lines that cannot be parsed, each with the first reason that applies."""
    carry = keep if keep is not None else [c for c in lines.columns if c != line_col]
    df = _with_values(lines, line_col)
    return df.where(F.col("reason").isNotNull()).select(*carry, line_col, "reason")


def listing_prices(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Price of each parseable line, as the reports read it and with group commas honoured.

    ``$1,250.00`` gives 0 in ``price`` (the comma cuts the value short) and 1250.00
    in ``price_thousands``, which removes commas between digits before splitting.
    """
    df = _keep(_with_values(lines, line_col), "skip", line_col)
    df = with_fields(df, remove_digit_group_commas(F.col(line_col)), "_clean")
    return df.select(
        F.col(line_col).alias("line"),
        money(F.col("_price")).alias("price"),
        money(field("_clean", "priceInfo")).alias("price_thousands"),
    )


def bid_flags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Both bid flags: ``bid`` (false only for an empty ``bidInfo``) and the strict
    ``has_bid_info`` (true only when ``bidInfo`` holds text)."""
    df = _keep(_with_values(lines, line_col), "skip", line_col)
    return df.select(
        F.col(line_col).alias("line"),
        (~F.col("_bid").eqNullSafe(F.lit(""))).alias("bid"),
        F.coalesce(F.col("_bid") != "", F.lit(False)).alias("has_bid_info"),
    )


def time_left_offsets(listings: DataFrame) -> DataFrame:
    """The two closing-time rules side by side for every sighting with closing text."""
    text = F.col("closingTimeText")
    additive = additive_seconds(text)
    return listings.where(text.isNotNull()).select(
        "id", "observedAt", "closingTimeText",
        first_rule_seconds(text).alias("first_rule_secs"),
        additive.alias("additive_secs"),
        F.timestamp_add("SECOND", additive, F.col("observedAt")).alias("closes_at"),
    )
