"""Snapshot operators checked against plain pandas over the sf0.01 table."""

import datetime as dt
import re
from collections import Counter

import pandas as pd
import pytest

from lotlens.operators import snapshots as Sn
from lotlens.plans import jobs
from lotlens.sources import tables as T


@pytest.fixture(scope="module")
def snaps(spark, sf01):
    return T.snapshot_lines(spark, sf01).cache()


@pytest.fixture(scope="module")
def pdf(snaps):
    p = snaps.toPandas()
    p["arrived_at"] = pd.to_datetime(p["arrived_at"], utc=True)
    return p


def is_day(s):
    if not re.fullmatch(r"[0-9]{8}", s or ""):
        return False
    try:
        dt.datetime.strptime(s, "%Y%m%d")
        return True
    except ValueError:
        return False


def is_stamp(s):
    if not re.fullmatch(r"[0-9]{12}", s or ""):
        return False
    try:
        dt.datetime.strptime(s, "%Y%m%d%H%M")
        return True
    except ValueError:
        return False


def stem(path):
    return path.split("/")[-1].replace(".ll", "")


def test_compact_matches_plain(snaps, pdf):
    want = Counter()
    for r in pdf.itertuples():
        day = r.file_path.split("/")[0]
        if is_day(day):
            line = r.raw.replace("]", "").replace("LatestListing [", f"date={stem(r.file_path)},")
            want[(day, line)] += 1
    got = Counter((r.day, r.line) for r in Sn.compact_snapshots(snaps).collect())
    assert got == want
    counts = {r.day: r.lines for r in Sn.daily_line_counts(snaps).collect()}
    assert sum(counts.values()) == sum(want.values())


def test_quarantine_matches_plain(snaps, pdf):
    want = {}
    for (path, arrived), g in pdf.groupby(["file_path", "arrived_at"]):
        day, name = path.split("/")[0], path.split("/")[-1]
        reason = ("bad_day_dir" if not is_day(day) else
                  "bad_extension" if not name.endswith(".ll") else
                  "bad_stamp" if not is_stamp(stem(path)) else
                  "day_mismatch" if stem(path)[:8] != day else None)
        if reason:
            want[path] = (reason, len(g))
    got = {r.file_path: (r.reason, r.lines) for r in Sn.snapshot_quarantine(snaps).collect()}
    assert got == want and len(got) > 0


def test_first_deliveries_and_redelivered(snaps, pdf):
    first = pdf.groupby("file_path")["arrived_at"].transform("min")
    want = len(pdf[pdf["arrived_at"] == first])
    assert Sn.first_deliveries(snaps).count() == want
    red = {r.file_path: r for r in Sn.redelivered_files(snaps).collect()}
    for path, g in pdf.groupby("file_path"):
        arrivals = sorted(g["arrived_at"].unique())
        if len(arrivals) < 2:
            assert path not in red
            continue
        r = red[path]
        copies = [Counter(zip(g[g.arrived_at == a].line_no, g[g.arrived_at == a].raw))
                  for a in arrivals]
        assert r.deliveries == len(arrivals)
        assert r.lines_first == sum(copies[0].values())
        assert r.same_content == all(c == copies[0] for c in copies)


def test_redelivered_detects_different_copy(spark):
    t0, t1 = dt.datetime(2024, 3, 20, 1), dt.datetime(2024, 3, 21, 1)
    rows = [("d/1/a.ll", 1, "x", t0), ("d/1/a.ll", 1, "x", t1),
            ("d/1/b.ll", 1, "x", t0), ("d/1/b.ll", 1, "y", t1),
            ("d/1/c.ll", 1, "x", t0), ("d/1/c.ll", 1, "x", t0), ("d/1/c.ll", 1, "x", t1)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, raw string, "
                                     "arrived_at timestamp")
    got = {r.file_path: (r.same_content, r.lines_first) for r in Sn.redelivered_files(df).collect()}
    assert got == {"d/1/a.ll": (True, 1), "d/1/b.ll": (False, 1), "d/1/c.ll": (False, 2)}


def test_gaps_and_late_files(snaps, pdf):
    clean = {p for p in pdf.file_path.unique()
             if is_day(p.split("/")[0]) and p.endswith(".ll") and is_stamp(stem(p))
             and stem(p)[:8] == p.split("/")[0]}
    by_cat = {}
    for p in clean:
        by_cat.setdefault(p.split("/")[1], set()).add(
            dt.datetime.strptime(stem(p), "%Y%m%d%H%M"))
    want = set()
    for cat, times in by_cat.items():
        ts = sorted(times)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 20 * 60:
                want.add((cat, a, b, int((b - a).total_seconds() // 60)))
    got = {(r.cat_id, r.gap_start.replace(tzinfo=None), r.gap_end.replace(tzinfo=None),
            r.minutes) for r in Sn.snapshot_gap_report(snaps).collect()}
    assert got == want
    late = Sn.late_file_report(snaps).collect()
    for r in late:
        assert r.delay_minutes > 60
    assert len(late) > 0


def test_exact_duplicates_and_reconciliation(spark, sf01, snaps, pdf):
    daily = T.daily_lines(spark, sf01)
    dpdf = daily.toPandas()
    want = {k: v for k, v in Counter(zip(dpdf.day_file, dpdf.line)).items() if v > 1}
    got = {(r.day_file, r.line): r.copies for r in Sn.exact_duplicate_lines(daily).collect()}
    assert got == want
    rec = Sn.ingest_reconciliation(snaps).collect()
    valid = pdf[pdf.file_path.map(lambda p: is_day(p.split("/")[0]))]
    first = valid.groupby("file_path")["arrived_at"].transform("min")
    assert sum(r.extra_lines for r in rec) == int((valid.arrived_at != first).sum())
    first_rows = Counter(p.split("/")[0] for p in valid[valid.arrived_at == first].file_path)
    assert {r.day: r.stream_lines for r in rec} == first_rows


def listing(auction):
    """A made-up listing line."""
    return (f"LatestListing [title=t, link=/a/auction-{auction}.htm, closingTimeText=closes in 5 mins, "
            "bidInfo=, priceInfo=$5.00;]")


def snapshot_rows(spark, files):
    """Rows of made-up files: ``(path, lines, hour of arrival)``."""
    rows = [(path, i + 1, raw, dt.datetime(2024, 3, 25, hour)) for path, lines, hour in files
            for i, raw in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, raw string, arrived_at timestamp")


def test_overlap_of_consecutive_snapshots(spark):
    files = [("20240320/7/202403200100.ll", [listing(1), listing(2), listing(2), "junk"], 1),
             ("20240320/7/202403200115.ll", [listing(2), listing(3)], 1),
             ("20240320/7/202403200115.ll", [listing(1), listing(2)], 2),
             ("20240320/7/202403200130.ll", ["junk"], 1),
             ("20240320/7/202403200145.ll", [listing(3)], 1),
             ("20240321/7/202403200116.ll", [listing(3)], 1),
             ("20240320/8/202403200115.ll", [listing(1)], 1)]
    got = sorted((r.cat_id, r.prev_stamp.minute, r.stamp.minute, r.prev_auctions, r.auctions, r.shared)
                 for r in Sn.snapshot_overlap(snapshot_rows(spark, files)).collect())
    assert got == [("7", 0, 15, 2, 2, 1), ("7", 15, 30, 2, 0, 0), ("7", 30, 45, 0, 1, 0)]


def test_misfiled_snapshots_return_to_their_day(spark, tmp_out):
    files = [("backup/7/202403200100.ll", [listing(1), listing(1), ""], 1),
             ("backup/7/202403200100.ll", [listing(9)], 2),
             ("old/7/202403200100.ll", [listing(1)], 0),
             ("backup/7/202403200115.ll", [listing(2)], 1),
             ("20240320/7/202403200115.ll", [listing(2)], 1),
             ("backup/7/202403200130.ll.tmp", [listing(3)], 1),
             ("backup/7/202413200130.ll", [listing(4)], 1)]
    snapshots = snapshot_rows(spark, files)
    stamped = listing(1).replace("]", "").replace("LatestListing [", "date=202403200100,")
    for _ in range(2):
        got = Counter(map(tuple, jobs.recover_misfiled(snapshots, f"{tmp_out}/daily", f"{tmp_out}/left").collect()))
        assert got == {("backup/7/202403200100.ll", "20240320", stamped): 2,
                       ("backup/7/202403200100.ll", "20240320", ""): 1}
        stored = Counter(map(tuple, jobs.read_daily_lines(spark, f"{tmp_out}/daily").collect()))
        assert stored == {("20240320", stamped): 2, ("20240320", ""): 1}
        left = spark.read.parquet(f"{tmp_out}/left")
        assert left.count() == 5 and left.where("file_path = 'old/7/202403200100.ll'").count() == 1
