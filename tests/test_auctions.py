"""Per-auction operators against plain Python over the parsed sf0.01 listings."""

from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotlens.operators import auctions as A
from lotlens.operators import listings as L
from lotlens.operators import reports as R
from lotlens.sources import tables as T


@pytest.fixture(scope="module")
def listings(spark, sf01):
    return L.parse_listings(T.daily_lines(spark, sf01), on_error="skip").cache()


@pytest.fixture(scope="module")
def rows(listings):
    return [r.asDict() for r in listings.withColumn(
        "obs", F.unix_micros("observedAt")).collect()]


def pref(r):
    """Sort key: ascending puts the preferred sighting first."""
    def s(v):
        return (v is None, v or "")
    return (-(r["obs"] if r["obs"] is not None else -10**18), not r["bid"], -r["priceInfo"],
            -(r["closingDate"] or 0), s(r["title"]), s(r["cat"]), s(r["link"]),
            s(r["closingTimeText"]))


def test_dedupe(listings, rows):
    best = {}
    for r in rows:
        k = (r["dayDate"], r["id"])
        if k not in best or pref(r) < pref(best[k]):
            best[k] = r
    got = {(r.dayDate, r.id): (r.observedAt, r.bid, r.priceInfo, r.title)
           for r in A.dedupe_listings(listings).collect()}
    assert got == {k: (v["observedAt"], v["bid"], v["priceInfo"], v["title"])
                   for k, v in best.items()}


def test_lifecycle_and_new_auctions(listings, rows):
    timed = [r for r in rows if r["obs"] is not None]
    by_id = defaultdict(list)
    for r in timed:
        by_id[r["id"]].append(r)
    life = {r.id: r for r in A.auction_lifecycle(listings).collect()}
    assert set(life) == set(by_id)
    new = defaultdict(int)
    for i, rs in by_id.items():
        last = min(rs, key=pref)
        first = max(rs, key=pref)
        got = life[i]
        assert (got.first_seen, got.last_seen) == (first["observedAt"], last["observedAt"])
        assert (got.first_price, got.last_price) == (first["priceInfo"], last["priceInfo"])
        assert got.sightings == len(rs) and got.days == len({r["dayDate"] for r in rs})
        assert got.ever_bid == any(r["bid"] for r in rs)
        assert got.main_cat == last["cat"].split("|")[0]
        earliest = min(rs, key=lambda r: (r["obs"], pref(r)[1:]))
        new[(earliest["dayDate"], earliest["cat"].split("|")[0])] += 1
    got_new = {(r.dayDate, r.cat): r.new_auctions for r in A.new_auctions_per_day(listings).collect()}
    assert got_new == dict(new)


def test_price_changes(listings, rows):
    by_id = defaultdict(list)
    for r in rows:
        if r["obs"] is not None:
            by_id[r["id"]].append((r["obs"], r["priceInfo"]))
    want = []
    for i, pts in by_id.items():
        pts.sort()
        for (t0, p0), (t1, p1) in zip(pts, pts[1:]):
            if p0 != p1:
                want.append((i, t0, t1, p1 - p0))
    got = [(r.id, r.a, r.b, r.change) for r in A.price_change_events(listings).select(
        "id", F.unix_micros("prev_seen").alias("a"), F.unix_micros("seen").alias("b"),
        "change").collect()]
    assert sorted(got) == sorted(want)


def test_distinct_and_approx(listings, rows):
    exact = defaultdict(set)
    bids = defaultdict(set)
    for r in rows:
        k = (r["dayDate"], r["cat"].split("|")[0])
        exact[k].add(r["id"])
        if r["bid"]:
            bids[k].add(r["id"])
    cats = listings.select("id", "dayDate", F.substring_index("cat", "|", 1).alias("cat"), "bid")
    got = {(r.dayDate, r.cat): (r.auctions, r.bid_auctions)
           for r in A.distinct_auctions_by_main_cat(cats).collect()}
    assert got == {k: (len(v), len(bids[k])) for k, v in exact.items()}
    est = {(r.dayDate, r.cat): r.auctions_est for r in
           A.approx_distinct_auctions_by_main_cat(R.listing_categories(listings)).collect()}
    for k, v in exact.items():
        assert abs(est[k] - len(v)) <= 0.05 * len(v)


def test_quantiles_rank_error(listings):
    tx = R.to_transactions(listings)
    prices = defaultdict(list)
    for r in tx.collect():
        prices[r.mainCat].append(float(r.priceInfo))
    for r in A.approx_price_quantiles(tx).collect():
        ps = prices[r.cat]
        assert r.n == len(ps)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(p <= v for p in ps) / len(ps)
            assert q - 0.01 <= share or share >= q
            assert sum(p < v for p in ps) / len(ps) <= q + 0.01


def test_top_bids_terms_catalog_hourly(spark, listings, rows):
    tx = R.to_transactions(listings)
    top = A.top_bids_per_day(tx, 3).collect()
    best = defaultdict(dict)
    for r in rows:
        if r["bid"] and r["dayDate"]:
            d = best[r["dayDate"]]
            d[r["id"]] = max(d.get(r["id"], Decimal("-1")), r["priceInfo"])
    for day, d in best.items():
        want = sorted(d.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        got = sorted((r.rank, r.id, r.price) for r in top if r.dayDate == day)
        assert got == [(i + 1, k, v) for i, (k, v) in enumerate(want)]
    terms = {(r.cat, r.term): r.auctions for r in A.title_term_counts(listings).collect()}
    assert all(len(t) >= 2 and t == t.lower() for _, t in terms)
    cat = {r.cat: r for r in A.category_catalog(listings).collect()}
    assert sum(r.sightings for r in cat.values()) == len(rows)
    hourly = A.hourly_activity(listings).agg(F.sum("sightings")).first()[0]
    assert hourly == sum(1 for r in rows if r["obs"] is not None)


def test_title_terms_unicode(spark):
    df = spark.createDataFrame([("1", "Café, CAFÉ & x-ray 4K", "a|b"),
                                ("2", "café", "a"), ("3", None, "a")],
                               "id string, title string, cat string")
    got = {(r.cat, r.term): r.auctions for r in A.title_term_counts(df).collect()}
    assert got == {("a", "café"): 2, ("a", "ray"): 1, ("a", "4k"): 1}


def test_estimated_sales_by_close_day(listings, rows):
    last = {}
    for r in rows:
        if r["obs"] is not None and (r["id"] not in last or pref(r) < pref(last[r["id"]])):
            last[r["id"]] = r
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in last.values():
        if r["bid"]:
            day = datetime.fromtimestamp(r["closingDate"] / 1000, timezone.utc).strftime("%Y%m%d")
            sale = want[day, r["cat"].split("|")[0]]
            sale[0] += 1
            sale[1] += r["priceInfo"]
    got = {(r.close_day, r.cat): [r.sales, r.value] for r in A.estimated_sales_by_close_day(listings).collect()}
    assert got == {k: [n, float(v)] for k, (n, v) in want.items()} and len(got) > 20


def test_price_band_histogram(listings, rows):
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in rows:
        if r["bid"]:
            price = r["priceInfo"]
            band = next((name for limit, name in ((1, "0-1"), (10, "1-10"), (100, "10-100"), (1000, "100-1000"))
                         if price < limit), "1000+")
            cell = want[r["cat"].split("|")[0], band]
            cell[0] += 1
            cell[1] += price
    got = {(r.cat, r.band): [r.sightings, r.value]
           for r in R.price_band_histogram(R.to_transactions(listings)).collect()}
    assert got == {k: [n, float(v)] for k, (n, v) in want.items()} and len({band for _, band in got}) >= 4
