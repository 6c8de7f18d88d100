"""Report reading, history and chart series."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.operators import history as Hi
from lotlens.operators import series as S
from lotlens.sources import reports as Rp
from lotlens.sources import tables as T

NUMBER = (int, float)


def plain_read(line, report):
    """Validity and typing of one report line with Python's json module."""
    if line.strip() == "":
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    day, cat, amount = obj.get("dayDate"), obj.get("cat"), obj.get("amount")
    if not isinstance(day, str) or not isinstance(cat, str):
        return None
    if isinstance(amount, bool) or not isinstance(amount, NUMBER) or amount != math.floor(amount):
        return None
    value = obj.get("value")
    value = float(value) if isinstance(value, NUMBER) and not isinstance(value, bool) else None
    return (report, day, cat, int(amount), value)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_read_reports_matches_json_module(spark, request, which):
    lines = T.report_lines(spark, request.getfixturevalue(which))
    want = Counter()
    for r in lines.collect():
        row = plain_read(r.line, r.report_file.split("/")[2])
        if row:
            want[row] += 1
    got = Counter(tuple(r) for r in Rp.read_reports(lines).collect())
    assert got == want
    read = {r.line for r in lines.collect() if plain_read(r.line, r.report_file.split("/")[2])}
    for r in Rp.report_line_quarantine(lines).collect():
        assert (r.line in read) == (r.reason in ("value_missing", "extra_field"))


def test_text_after_the_object_is_no_report_line(spark):
    good = '{"dayDate":"20240101","cat":"a","amount":1,"value":1.0}'
    made_up = [good, good + " ", good + " junk", good + good, good + "," + good, good + ",null"]
    lines = spark.createDataFrame([("reports/20240101/transactionsByMainCat/r.json", s) for s in made_up],
                                  "report_file string, line string")
    assert Rp.read_reports(lines).count() == 2
    assert {(r.line, r.reason) for r in Rp.report_line_quarantine(lines).collect()} == \
        {(s, "not_json") for s in made_up[2:]}


def test_quarantine_reasons(spark):
    # made-up report lines, one per problem
    lines = [("reports/20240101/transactionsByMainCat/r.json", s) for s in [
        "", "{\"dayDate\":\"20240101\",\"cat\"", "[1]",
        '{"dayDate":20240101,"cat":"a","amount":1,"value":1.0}',
        '{"dayDate":"20240101","cat":"a","amount":1.5,"value":1.0}',
        '{"dayDate":"20240101","cat":"a","amount":1,"value":"1.0"}',
        '{"dayDate":"20240101","cat":"a","amount":1,"value":1.0,"note":"x"}',
        '{"dayDate":"20240101","cat":"a","amount":12.0,"value":1.0}']]
    df = spark.createDataFrame(lines, "report_file string, line string")
    got = [r.reason for r in Rp.report_line_quarantine(df).collect()]
    assert sorted(got) == sorted(["empty", "not_json", "not_json", "bad_field", "bad_field",
                                  "value_missing", "extra_field"])
    assert [r.amount for r in Rp.read_reports(df).collect() if r.value == 1.0 and
            r.cat == "a"] == [1, 12]


SAMPLE = [("20150825", "cat1", 6, 10.0), ("20150825", "cat2", 3, 7.0),
          ("20150825", "cat3", 6, 15.0), ("20150826", "cat1", 7, 11.0),
          ("20150826", "cat2", 5, 2.0), ("20150826", "cat3", 2, 19.0)]


@pytest.fixture()
def history(spark):
    return spark.createDataFrame([(c, d, a, v) for d, c, a, v in SAMPLE],
                                 "cat string, dayDate string, amount bigint, value double")


def test_stack_offsets_and_shares(history):
    aligned = S.align_series(history)
    got = {(r.dayDate, r.cat): (r.y0, r.top) for r in S.stack_offsets(aligned).collect()}
    assert got[("20150825", "cat2")] == (10.0, 17.0)
    assert got[("20150826", "cat3")] == (13.0, 32.0)
    shares = {(r.dayDate, r.cat): r.share for r in S.daily_shares(history).collect()}
    assert shares[("20150825", "cat1")] == 0.3125 and shares[("20150826", "cat2")] == 0.0625


def test_history_doubles_repeated_day(spark):
    rows = [("transactionsByMainCat", d, c, a, v) for d, c, a, v in SAMPLE + SAMPLE[:3]]
    reports = spark.createDataFrame(rows, Rp.REPORT_SCHEMA)
    h = Hi.category_history(reports)
    series = {r.cat: [(s.dayDate, s.amount, s.value) for s in r.series]
              for r in Hi.series_by_category(h).collect()}
    assert series["cat1"] == [("20150826", 7, 11.0), ("20150825", 12, 20.0)]


def test_align_indexed_epoch_by_day(spark):
    h = spark.createDataFrame([("a", "20240101", 1, 1.0), ("b", "20240102", 2, None),
                               ("a", "20240103", 3, 3.0)],
                              "cat string, dayDate string, amount bigint, value double")
    aligned = {(r.cat, r.dayDate): (r.amount, r.value, r.filled)
               for r in S.align_series(h).collect()}
    assert len(aligned) == 6 and aligned[("b", "20240101")] == (0, 0.0, True)
    assert aligned[("b", "20240102")] == (2, 0.0, False)
    idx = {r.key: (r.series, [(p.x, p.y) for p in r.values])
           for r in S.indexed_series(S.align_series(h)).collect()}
    assert idx["a"] == (0, [(0, 1.0), (1, 0.0), (2, 3.0)]) and idx["b"][0] == 1
    ep = {r.key: [(p.x, p.y) for p in r.values] for r in S.epoch_series(h).collect()}
    assert ep["a"] == [(1704067200000, 1.0), (1704240000000, 3.0)]
    days = {r.date: [v.cat for v in r.values] for r in S.series_by_day(h).collect()}
    assert days == {"2024-01-01": ["a"], "2024-01-02": ["b"], "2024-01-03": ["a"]}
    ext = S.series_extent(h).collect()[0]
    assert (ext.first_day, ext.last_day, ext.max_total) == ("20240101", "20240103", 3.0)


def test_changes_rolling_trend_and_last_days(spark):
    h = spark.createDataFrame([("a", "20240101", 1, 1.0), ("a", "20240105", 2, 3.0),
                               ("a", "20240110", 4, 5.0), ("b", "20240110", 1, 2.0),
                               ("a", "bad", 1, 1.0)],
                              "cat string, dayDate string, amount bigint, value double")
    dod = {(r.cat, r.dayDate): (r.prev_day, r.amount_change, r.value_change)
           for r in S.day_over_day_change(h.where("dayDate != 'bad'")).collect()}
    assert dod[("a", "20240105")] == ("20240101", 1, 2.0) and dod[("b", "20240110")][0] is None
    roll = {(r.cat, r.dayDate): (r.amount_7d, r.value_7d) for r in S.rolling_7day_value(h).collect()}
    assert roll[("a", "20240105")] == (3, 4.0) and roll[("a", "20240110")] == (6, 8.0)
    assert ("a", "bad") not in roll
    fit = {r.cat: r for r in S.value_trend_fit(h).collect()}
    assert set(fit) == {"a"}
    xs, ys = [0, 4, 9], [1.0, 3.0, 5.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert fit["a"].slope == pytest.approx(slope)
    assert fit["a"].forecast == pytest.approx(my - slope * mx + slope * 10)
    last = sorted(r.dayDate for r in Hi.last_n_days(h, 7).collect())
    assert last == ["20240105", "20240110", "20240110"]
    assert sorted(r.dayDate for r in Hi.last_n_days(h, 1, as_of="20240105").collect()) == \
        ["20240105"]


def test_history_over_split_inputs_adds_up(spark, sf01):
    reports = Rp.read_reports(T.report_lines(spark, sf01))
    whole = Hi.category_history(reports)
    halves = [reports.where(F.pmod(F.hash("cat", "amount"), F.lit(2)) == i) for i in (0, 1)]
    parts = Hi.category_history(Hi.category_history(halves[0]).unionByName(
        Hi.category_history(halves[1])))
    a = {(r.cat, r.dayDate): (r.amount, r.value) for r in whole.collect()}
    b = {(r.cat, r.dayDate): (r.amount, r.value) for r in parts.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1])


def test_listing_history_matches_plain_sum(spark, sf01):
    from lotlens.plans import queries as Q
    want = {}
    for r in T.report_lines(spark, sf01).collect():
        row = plain_read(r.line, r.report_file.split("/")[2])
        if row and row[0] == "listingsByMainCat":
            key = (row[2], row[1])
            want[key] = want.get(key, 0) + row[3]
    got = {}
    for r in Q.listing_history(spark, sf01).collect():
        days = [s.dayDate for s in r.series]
        assert days == sorted(days, reverse=True)
        for s in r.series:
            got[(r.cat, s.dayDate)] = s.amount
    assert got == want and len(got) > 0
