"""Listing parse: goldens, per-quirk cases and a row-by-row check against a plain parser."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotlens.operators import listings as L
from lotlens.operators.fields import listing_fields
from lotlens.sources import tables as T

import plain_parser as P

GOLDEN = ("date=201508280242,title=this is the title, link=/building-renovation/tools/"
          "hand-tools/pliers/auction-936782526.htm, closingTimeText=closes in 2 mins, "
          "bidInfo=, priceInfo=$45.00;")


def lines_df(spark, lines):
    return spark.createDataFrame([(f"d{i}", s) for i, s in enumerate(lines)],
                                 "day_file string, line string")


def one(spark, line):
    rows = L.parse_listings(lines_df(spark, [line]), on_error="skip").collect()
    return rows[0] if rows else None


def test_golden_line(spark):
    r = one(spark, GOLDEN)
    assert r.id == "936782526"
    assert r.dayDate == "20150828"
    assert r.title == "this is the title"
    assert r.cat == "building-renovation|tools|hand-tools|pliers"
    assert r.link == "/building-renovation/tools/hand-tools/pliers/auction-936782526.htm"
    assert r.bid is False
    assert r.priceInfo == Decimal("45.00")
    assert r.closingDate == 1440729840000


@pytest.mark.parametrize("title,expected", [
    ("saw, blue", "saw"), ("a=b", ""), ("a=", "a"), ("a, title=b", "b")])
def test_title_quirks(spark, title, expected):
    line = GOLDEN.replace("title=this is the title", f"title={title}")
    assert one(spark, line).title == expected


@pytest.mark.parametrize("price,expected,thousands", [
    ("$1,250.00", "0.00", "1250.00"), ("$45", "0.00", "0.00"), ("$1.999", "1.99", "1.99"),
    ("Buy Now $30.00", "30.00", "30.00")])
def test_prices(spark, price, expected, thousands):
    line = GOLDEN.replace("priceInfo=$45.00", f"priceInfo={price}")
    r = L.listing_prices(lines_df(spark, [line])).collect()[0]
    assert r.price == Decimal(expected)
    assert r.price_thousands == Decimal(thousands)


def test_bid_flags(spark):
    missing = GOLDEN.replace(" bidInfo=,", "")
    zero = GOLDEN.replace("bidInfo=,", "bidInfo=0 bids,")
    rows = {r.line: r for r in L.bid_flags(lines_df(spark, [GOLDEN, missing, zero])).collect()}
    assert (rows[GOLDEN].bid, rows[GOLDEN].has_bid_info) == (False, False)
    assert (rows[missing].bid, rows[missing].has_bid_info) == (True, False)
    assert (rows[zero].bid, rows[zero].has_bid_info) == (True, True)


@pytest.mark.parametrize("text,first,added", [
    ("closes in 2 mins 30 secs", 30, 150), ("closes in 1 hour 5 mins", 300, 3900),
    ("closes in 1 sec", 1, 0), ("closes in 3 days", 0, 0), ("Closes in 7  mins", 420, 0)])
def test_closing_time_rules(spark, text, first, added):
    line = GOLDEN.replace("closes in 2 mins", text)
    listings = L.parse_listings(lines_df(spark, [line]), on_error="skip")
    r = L.time_left_offsets(listings).collect()[0]
    assert (r.first_rule_secs, r.additive_secs) == (first, added)


def test_link_without_category(spark):
    r = one(spark, GOLDEN.replace("/building-renovation/tools/hand-tools/pliers/", "/"))
    assert (r.id, r.cat) == ("936782526", "")


@pytest.mark.parametrize("line,reason", [
    ("", "blank"), ("  \t ", "blank"),
    (GOLDEN.replace(" priceInfo=$45.00;", ""), "no_price"),
    (GOLDEN.replace(" link=/building-renovation/tools/hand-tools/pliers/auction-936782526.htm,",
                    ""), "no_link"),
    (GOLDEN.replace(" closingTimeText=closes in 2 mins,", ""), "no_closing_text"),
    (GOLDEN.replace("201508280242", "20150828"), "bad_date"),
    (GOLDEN.replace("link=/building-renovation/tools/hand-tools/pliers/", "link="), "bad_link"),
])
def test_rejections(spark, line, reason):
    rows = L.rejected_lines(lines_df(spark, [line])).collect()
    assert [r.reason for r in rows] == [reason]
    assert L.parse_listings(lines_df(spark, [line]), on_error="skip").count() == 0


def test_fail_mode_raises(spark):
    df = L.parse_listings(lines_df(spark, [GOLDEN, ""]), on_error="fail")
    with pytest.raises(Exception, match="malformed listing line"):
        df.collect()


def test_missing_date_keeps_line_without_day(spark):
    r = one(spark, GOLDEN.replace("date=201508280242,", ""))
    assert r.dayDate is None and r.observedAt is None and r.closingDate is None


def _spark_rows(df):
    return df.select(
        "id", "dayDate", "title", "cat", "link", "bid", F.col("priceInfo").cast("string"),
        "closingDate", "closingTimeText", F.unix_seconds("observedAt")).collect()


def _plain_rows(lines):
    out = []
    for line in lines:
        p = P.parse(line)
        if p is not None:
            out.append((p["id"], p["dayDate"], p["title"], p["cat"], p["link"], p["bid"],
                        str(p["priceInfo"]), p["closingDate"], p["closingTimeText"],
                        int(p["observedAt"].timestamp()) if p["observedAt"] else None))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_parse_matches_plain_parser(spark, request, which):
    base = request.getfixturevalue(which)
    daily = T.daily_lines(spark, base)
    lines = [r.line for r in daily.collect()]
    spark_rows = Counter(tuple(r) for r in _spark_rows(L.parse_listings(daily, on_error="skip")))
    assert spark_rows == Counter(_plain_rows(lines))
    rejected = Counter((r.line, r.reason) for r in L.rejected_lines(daily).collect())
    assert rejected == Counter((s, P.reason(s)) for s in lines if P.reason(s) is not None)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_fields_match_plain_parser(spark, request, which):
    daily = T.daily_lines(spark, request.getfixturevalue(which))
    got = Counter((r.line, tuple((f.key, f.value) for f in r.fields))
                  for r in listing_fields(daily).collect())
    want = Counter((r.line, tuple(P.fields(r.line))) for r in daily.collect())
    assert got == want


def test_time_left_matches_plain_rules(spark, sf01):
    listings = L.parse_listings(T.daily_lines(spark, sf01), on_error="skip")
    for r in L.time_left_offsets(listings).collect():
        assert r.first_rule_secs == P.first_rule(r.closingTimeText)
        assert r.additive_secs == P.additive(r.closingTimeText)
