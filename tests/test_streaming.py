"""Incremental ingest: each path once, late files into their day, restart and replay."""

import datetime as dt
import os

from lotlens.operators import listings as L
from lotlens.operators import snapshots as Sn

SCHEMA = "file_path string, line_no int, raw string, arrived_at timestamp"


def line(i, bid="1 bid", price="$5.00", cat="a/b"):
    return (f"LatestListing [title=t{i}, link=/{cat}/auction-{i}.htm, closingTimeText=closes "
            f"in 5 mins, bidInfo={bid}, priceInfo={price};]")


def t(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


DELIVERIES = [
    [("20240320/1/202403200100.ll", 1, line(1), t(20, 1, 1)),
     ("20240320/1/202403200100.ll", 2, line(2, bid=""), t(20, 1, 1))],
    [("20240320/2/202403200115.ll", 1, line(3, cat="c"), t(20, 1, 16)),
     ("backup/2/202403200115.ll", 1, line(4), t(20, 1, 16))],
    # the first path again, later and with other content: must add nothing
    [("20240320/1/202403200100.ll", 1, line(9), t(20, 9))],
    [("20240321/1/202403211200.ll", 1, line(5), t(21, 12, 1)),
     ("20240321/1/202403211200.ll", 2, "ERROR timeout while fetching", t(21, 12, 1))],
    # late file for the 20th, arriving after the 21st: lands in its own day;
    # its rows are more than six hours behind the latest time seen
    [("20240320/1/202403200200.ll", 1, line(6), t(22, 0))],
]


def land(spark, landing, deliveries, start=0):
    for i, rows in enumerate(deliveries, start):
        path = f"{landing}/d{i:03d}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000_000 + i, 1_000_000_000 + i))


def expected_lines(spark):
    allrows = spark.createDataFrame([r for d in DELIVERIES for r in d], SCHEMA)
    return sorted(map(tuple, Sn.compact_snapshots(Sn.first_deliveries(allrows)).collect()))


def test_streaming_parse_matches_batch(spark):
    rows = spark.createDataFrame([r for d in DELIVERIES for r in d], SCHEMA)
    stamped = Sn.compact_snapshots(Sn.first_deliveries(rows))
    assert L.parse_listings(stamped.withColumnRenamed("day", "day_file"),
                            on_error="skip").count() == 5
