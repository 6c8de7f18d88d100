"""Snapshot coverage against a plain recount, and the stored side of the report queries."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from lotlens.plans import queries as Q
from lotlens.sources import tables as T


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_snapshot_coverage(spark, request, which):
    base = request.getfixturevalue(which)
    flagged = {r.file_path for r in Q.snapshot_quarantine(spark, base).collect()}
    seen = defaultdict(set)
    for r in T.snapshot_lines(spark, base).select("file_path").distinct().collect():
        if r.file_path not in flagged:
            _, category, name = r.file_path.split("/")
            taken = datetime.strptime(name.removesuffix(".ll"), "%Y%m%d%H%M").replace(tzinfo=timezone.utc)
            minutes = (taken.minute + 7.5) // 15 * 15
            quarter = taken.replace(minute=0) + timedelta(minutes=minutes)
            seen[category, quarter.strftime("%Y%m%d")].add(quarter)
    days = {day for _, day in seen}
    want = {(c, d): len(seen.get((c, d), ())) for c in {c for c, _ in seen} for d in days}
    got = {(r.cat_id, r.day): r.snapshots for r in Q.snapshot_coverage(spark, base).collect()}
    assert got == want and len(want) > 10


def test_coverage_is_equal_in_all_time_zones(spark, odd_dir):
    want = sorted(map(tuple, Q.snapshot_coverage(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(map(tuple, Q.snapshot_coverage(spark, odd_dir).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
