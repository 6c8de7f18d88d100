"""Jobs on files: snapshot tree -> daily lines -> reports -> history and trees."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lotlens.operators import listings as L
from lotlens.operators import snapshots as Sn
from lotlens.plans import jobs
from lotlens.sources import reports as Rp

LINE1 = ("LatestListing [title=saw [new], link=/a/b/auction-1.htm, "
         "closingTimeText=closes in 2 mins, bidInfo=1 bid, priceInfo=$4.00;]")
LINE2 = ("LatestListing [title=drill, link=/a/c/d/auction-2.htm, "
         "closingTimeText=closes in 9 mins, bidInfo=, priceInfo=$7.50;]")


def make_tree(root, files):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_stamp_golden(spark):
    df = spark.createDataFrame([("20150828/1/201508280242.ll", 1, LINE1.replace(
        "bidInfo=1 bid", "bidInfo="), None)], "file_path string, line_no int, raw string, "
                                                  "arrived_at timestamp")
    assert Sn.compact_snapshots(df).collect()[0].line == (
        "date=201508280242,title=saw [new, link=/a/b/auction-1.htm, "
        "closingTimeText=closes in 2 mins, bidInfo=, priceInfo=$4.00;")


def test_report_rerun_changes_nothing(spark, sf01, tmp_out):
    from lotlens.sources import tables as T
    out = os.path.join(tmp_out, "rep")
    lines = T.daily_lines(spark, sf01)
    jobs.run_daily_reports(lines, out, on_error="skip")
    first = sorted(map(tuple, Rp.read_report_files(spark, out).collect()))
    jobs.run_daily_reports(lines, out, on_error="skip")
    assert sorted(map(tuple, Rp.read_report_files(spark, out).collect())) == first
    assert len(first) > 0


def test_upsert_history(spark, tmp_out):
    hist = os.path.join(tmp_out, "hist")
    rep = os.path.join(tmp_out, "r")

    def write(day, cat, amount, value, run):
        d = os.path.join(rep, run, day, "transactionsByMainCat")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, "part.json"), "a", encoding="utf-8") as fh:
            fh.write(json.dumps({"dayDate": day, "cat": cat, "amount": amount,
                                 "value": value}) + "\n")
    write("20240101", "a", 1, 1.0, "r1")
    write("20240102", "a", 2, 2.0, "r1")
    jobs.upsert_history(spark, f"{rep}/r1", hist)
    write("20240102", "a", 5, 5.0, "r2")
    write("20240103", "b", 1, 1.5, "r2")
    jobs.upsert_history(spark, f"{rep}/r2", hist)
    jobs.upsert_history(spark, f"{rep}/r2", hist)
    got = sorted((r.cat, r.dayDate, r.amount, r.value) for r in
                 spark.read.parquet(hist).select("cat", F.col("dayDate").cast("string"),
                                                 "amount", "value").collect())
    assert got == [("a", "20240101", 1, 1.0), ("a", "20240102", 5, 5.0),
                   ("b", "20240103", 1, 1.5)]


def test_read_flat_daily_files(spark, tmp_out):
    flat = os.path.join(tmp_out, "flat")
    make_tree(flat, {"20240301": ["a", "", " b\t"], "20240302": ["c"], "sub/20240303": ["d"]})
    got = sorted(map(tuple, jobs.read_daily_lines(spark, flat).collect()))
    assert got == [("20240301", ""), ("20240301", " b\t"), ("20240301", "a"), ("20240302", "c")]
    assert jobs.read_daily_lines(spark, os.path.join(tmp_out, "none")).count() == 0


def folders(tmp_out):
    return [os.path.join(tmp_out, d) for d in ("daily", "reports", "history", "documents", "quarantine")]


def history_rows(df):
    return sorted((r.dayDate, r.cat, r.amount, r.value) for r in df.collect())


def test_followed_tree_is_archived_once_merged(spark, tmp_out):
    root, archive, checkpoint = (os.path.join(tmp_out, d) for d in ("tree", "archive", "checkpoint"))

    def files(folder):
        return sorted(f for _, _, names in os.walk(folder) for f in names if f.endswith(".ll"))

    for name in ("202403010900.ll", "202403010915.ll", "202403010930.ll"):
        make_tree(root, {f"20240301/1/{name}": [LINE1]})
        jobs.follow_nightly(spark, root, checkpoint, *folders(tmp_out), archive_dir=archive)
        assert sorted(files(root) + files(archive))[-1] == name
    assert "202403010900.ll" in files(archive)
    assert len(files(root)) <= 1
    assert history_rows(jobs.read_history(spark, folders(tmp_out)[2])) == [("20240301", "a", 3, 12.0)]


def test_views_answer_sql(spark):
    """Counts by category and bids, asked in SQL."""
    lines = spark.createDataFrame([(LINE1.replace("LatestListing [", "date=202403010900,"),),
                                   (LINE2.replace("LatestListing [", "date=202403010900,"),)], "line string")
    jobs.register_views(L.parse_listings(lines))
    assert [tuple(r) for r in spark.sql("SELECT cat, count(*) FROM listingByCat GROUP BY cat").collect()] == [("a", 2)]
    assert [float(r[0]) for r in spark.sql("SELECT sum(priceInfo) FROM transaction").collect()] == [4.0]
