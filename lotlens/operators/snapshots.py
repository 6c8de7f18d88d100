"""Snapshot files: validation, compaction into daily lines and delivery audits.

A scraper writes one snapshot of a category's latest listings every 15 minutes
to ``<day dir>/<category dir>/<yyyyMMddHHmm>.ll``; the observation time exists
only in the file name. Compaction stamps every line with that time and appends
it to the daily file of its day directory.

Input rows follow the ``snapshot_lines`` layout: ``file_path, line_no, raw,
arrived_at``. A *delivery* is all rows sharing ``(file_path, arrived_at)``; a
path delivered twice has two deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.dates import day_text, is_day, parse_stamp
from lotlens.operators.listings import parse_listings

#: The marker that opens every listing line of a snapshot file.
LISTING_MARKER = "LatestListing ["
SNAPSHOT_EXTENSION = ".ll"


def _segments() -> Column:
    return F.split(F.col("file_path"), "/")


def day_dir() -> Column:
    return F.get(_segments(), 0)


def category_dir() -> Column:
    return F.get(_segments(), 1)


def file_name() -> Column:
    return F.element_at(_segments(), -1)


def stem() -> Column:
    """The file name with every ``.ll`` removed (``x.ll.tmp`` becomes ``x.tmp``)."""
    return F.replace(file_name(), F.lit(SNAPSHOT_EXTENSION), F.lit(""))


def valid_day_dir() -> Column:
    return is_day(day_dir())


def stamp_line(raw: Column, stamp: Column) -> Column:
    """Remove every ``]`` and turn the listing marker into ``date=<stamp>,``."""
    return F.replace(F.replace(raw, F.lit("]"), F.lit("")), F.lit(LISTING_MARKER),
                     F.concat(F.lit("date="), stamp, F.lit(",")))


def read_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed snapshot rows for valid day directories (repeats kept)."""
    return snapshots.where(valid_day_dir()).select(
        day_dir().alias("dirDay"), category_dir().alias("catId"), stem().alias("stamp"),
        "line_no", "raw", "arrived_at")


def compact_snapshots(snapshots: DataFrame) -> DataFrame:
    """Stamped daily lines ``day, line`` for every row under a valid day directory.

    Redelivered files and repeated rows are kept: compaction appends.
    """
    return snapshots.where(valid_day_dir()).select(
        day_dir().alias("day"), stamp_line(F.col("raw"), stem()).alias("line"))


def quarantine_reason() -> Column:
    """First problem of a snapshot file, or null when it may be merged as is."""
    name = file_name()
    stamp = parse_stamp(stem())
    return (F.when(~valid_day_dir(), F.lit("bad_day_dir"))
            .when(~F.coalesce(name.endswith(SNAPSHOT_EXTENSION), F.lit(False)),
                  F.lit("bad_extension"))
            .when(stamp.isNull(), F.lit("bad_stamp"))
            .when(F.substring(stem(), 1, 8) != day_dir(), F.lit("day_mismatch")))


def deliveries(snapshots: DataFrame) -> DataFrame:
    """One row per delivery ``(file_path, arrived_at)`` with its line count."""
    return snapshots.groupBy("file_path", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))


def snapshot_quarantine(snapshots: DataFrame) -> DataFrame:
    """Deliveries that must not be merged as they are, with the first problem found."""
    return (deliveries(snapshots)
            .select("file_path", "arrived_at", "lines", quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def daily_line_counts(snapshots: DataFrame) -> DataFrame:
    """Compacted lines and contributing deliveries per day."""
    files = deliveries(snapshots.where(valid_day_dir()))
    return (files.groupBy(day_dir().alias("day"))
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).alias("files")))


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Quarter-hours with a clean snapshot, and their share of the day's 96, per category directory and day.

    A stamp counts for the nearest quarter-hour. Every category directory is shown for every day that
    occurs, with zero where it has none; the list of days is one small array.
    """
    quarter = F.floor((F.unix_seconds(parse_stamp(stem())) + 450) / 900)
    seen = (snapshots.select("file_path").distinct().where(quarantine_reason().isNull())
            .select(category_dir().alias("cat_id"), quarter.alias("quarter")).distinct()
            .groupBy("cat_id", day_text(F.date_from_unix_date(F.floor(F.col("quarter") / 96).cast("int"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("snapshots")))
    days = seen.select(F.array_sort(F.collect_set("day"))).scalar()
    grid = seen.select("cat_id").distinct().select("cat_id", F.explode(days).alias("day"))
    count = F.coalesce("snapshots", F.lit(0)).cast("bigint")
    return grid.join(seen, ["cat_id", "day"], "left") \
        .select("cat_id", "day", count.alias("snapshots"), F.round(count / 96, 6).alias("share"))


def snapshot_gap_report(snapshots: DataFrame, threshold_minutes: int = 20) -> DataFrame:
    """Holes longer than the threshold in each category's snapshot schedule.

    Only clean files count, and a redelivery adds no stamp. The window runs over
    distinct stamps per category, whose number is bounded by the schedule, not by
    the number of listing lines.
    """
    stamps = (snapshots.select("file_path").distinct()
              .where(quarantine_reason().isNull())
              .select(category_dir().alias("cat_id"), parse_stamp(stem()).alias("t"))
              .distinct())
    w = Window.partitionBy("cat_id").orderBy("t")
    gaps = stamps.select("cat_id", F.lag("t").over(w).alias("gap_start"),
                         F.col("t").alias("gap_end"))
    minutes = ((F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("gap_start")))
               / F.lit(60))
    return (gaps.where(F.col("gap_start").isNotNull())
            .withColumn("minutes", F.floor(minutes).cast("bigint"))
            .where(F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("gap_start"))
                   > threshold_minutes * 60)
            .select("cat_id", "gap_start", "gap_end", "minutes"))


def late_file_report(snapshots: DataFrame, limit_minutes: int = 60) -> DataFrame:
    """Deliveries that arrived more than ``limit_minutes`` after their stamp."""
    d = deliveries(snapshots).withColumn("stamp_time", parse_stamp(stem()))
    delay_s = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("stamp_time"))
    return (d.where(F.col("stamp_time").isNotNull() & (delay_s > limit_minutes * 60))
            .select("file_path", "arrived_at", "stamp_time",
                    F.floor(delay_s / F.lit(60)).cast("bigint").alias("delay_minutes"),
                    "lines"))


def first_deliveries(snapshots: DataFrame) -> DataFrame:
    """The rows of the first delivery of every path; later deliveries are dropped.

    This is what an ingest that reads each path once keeps.
    """
    firsts = snapshots.groupBy("file_path").agg(F.min("arrived_at").alias("_first"))
    return (snapshots.join(firsts, "file_path")
            .where(F.col("arrived_at") == F.col("_first")).drop("_first"))


def redelivered_files(snapshots: DataFrame) -> DataFrame:
    """Paths delivered more than once, and whether all copies hold the same rows.

    Only the rows of such paths are compared, as one sorted list of ``(line_no, raw)`` for each
    delivery. A delivery is one scrape of one category, so the list is short.
    """
    several = (snapshots.groupBy("file_path")
               .agg(F.min("arrived_at").alias("_from"), F.max("arrived_at").alias("_to"))
               .where(F.col("_from") < F.col("_to")).select("file_path"))
    copies = (snapshots.join(several, "file_path", "left_semi").groupBy("file_path", "arrived_at")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "raw"))).alias("rows")))
    return (copies.groupBy("file_path")
            .agg(F.count("arrived_at").alias("deliveries"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"),
                 F.min_by(F.size("rows"), "arrived_at").cast("bigint").alias("lines_first"),
                 (F.min("rows") == F.max("rows")).alias("same_content")))


def exact_duplicate_lines(daily: DataFrame) -> DataFrame:
    """Lines occurring more than once in the same daily file, with their count."""
    return (daily.groupBy("day_file", "line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ingest_reconciliation(snapshots: DataFrame) -> DataFrame:
    """Per day, lines of the batch merge, which takes every delivery, against those of an ingest that
    reads each path once. Lines are counted per delivery first; the rest works on those counts."""
    files = (deliveries(snapshots.where(valid_day_dir())).groupBy("file_path")
             .agg(F.sum("lines").alias("batch"), F.min_by("lines", "arrived_at").alias("stream")))
    return (files.groupBy(day_dir().alias("day"))
            .agg(F.sum("batch").alias("batch_lines"), F.sum("stream").alias("stream_lines"))
            .withColumn("extra_lines", F.col("batch_lines") - F.col("stream_lines")))


def snapshot_overlap(snapshots: DataFrame) -> DataFrame:
    """Auctions that each snapshot shares with the one before it in its category.

    Where they share none, listings may have come and gone unseen. Only clean files and first
    deliveries count; a snapshot without auctions keeps its place. A snapshot's ids are one short list.
    """
    clean = snapshots.where(quarantine_reason().isNull())
    firsts = clean.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    stamped = clean.select("file_path", "arrived_at", stamp_line(F.col("raw"), stem()).alias("line"))
    ids = (parse_listings(stamped, on_error="skip", keep=["file_path", "arrived_at"])
           .groupBy("file_path", "arrived_at").agg(F.collect_set("id").alias("ids")))
    seen = (firsts.join(ids, ["file_path", "arrived_at"], "left")
            .select(category_dir().alias("cat_id"), parse_stamp(stem()).alias("stamp"),
                    F.coalesce("ids", F.array().cast("array<string>")).alias("ids")))
    order = Window.partitionBy("cat_id").orderBy("stamp")
    pairs = seen.select("cat_id", F.lag("stamp").over(order).alias("prev_stamp"), "stamp",
                        F.lag("ids").over(order).alias("_before"), "ids")
    return pairs.where(F.col("prev_stamp").isNotNull()).select(
        "cat_id", "prev_stamp", "stamp", F.size("_before").cast("bigint").alias("prev_auctions"),
        F.size("ids").cast("bigint").alias("auctions"),
        F.size(F.array_intersect("_before", "ids")).cast("bigint").alias("shared"))


def recoverable_files(snapshots: DataFrame) -> DataFrame:
    """Deliveries ``file_path, arrived_at`` under a badly named day directory whose day is known from the file name.

    A file that also lies under a proper day directory (same category and file name) is merged already.
    Of several misfiled copies the smallest path counts, and of that its first delivery.
    """
    dated = parse_stamp(stem()).isNotNull() & (file_name() == F.concat(stem(), F.lit(SNAPSHOT_EXTENSION)))
    copies = (snapshots.where(dated).groupBy(category_dir().alias("cat_id"), file_name().alias("name"))
              .agg(F.max(valid_day_dir()).alias("merged"), F.min(F.struct("file_path", "arrived_at")).alias("_file")))
    return copies.where(~F.col("merged")).select("_file.*")


def recovered_lines(snapshots: DataFrame) -> DataFrame:
    """Stamped lines ``file_path, day, line`` of :func:`recoverable_files`, each for the day it was taken."""
    return (snapshots.join(recoverable_files(snapshots), ["file_path", "arrived_at"], "left_semi")
            .select("file_path", F.substring(stem(), 1, 8).alias("day"), stamp_line(F.col("raw"), stem()).alias("line")))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same results independently of the Spark expressions above.

#: Strict yyyyMMdd day directory, the file stem, and the stamped daily line.
COMPACT_SNAPSHOTS_SQL = """
WITH f AS (
  SELECT split_part(file_path, '/', 1) AS day,
         replace(string_split(file_path, '/')[-1], '.ll', '') AS stem, raw
  FROM snapshot_lines)
SELECT day, replace(replace(raw, ']', ''), 'LatestListing [', 'date=' || stem || ',') AS line
FROM f
WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
"""

#: Lines and distinct deliveries per valid day directory.
DAILY_LINE_COUNTS_SQL = """
SELECT split_part(file_path, '/', 1) AS day, count(*) AS lines,
       count(DISTINCT (file_path, arrived_at)) AS files
FROM snapshot_lines
WHERE regexp_full_match(split_part(file_path, '/', 1), '[0-9]{8}')
  AND try_strptime(split_part(file_path, '/', 1), '%Y%m%d') IS NOT NULL
GROUP BY 1
"""

#: First problem of every delivery that must not be merged as it is.
SNAPSHOT_QUARANTINE_SQL = """
WITH d AS (
  SELECT file_path, arrived_at, count(*) AS lines,
         split_part(file_path, '/', 1) AS day,
         string_split(file_path, '/')[-1] AS name,
         replace(string_split(file_path, '/')[-1], '.ll', '') AS stem
  FROM snapshot_lines GROUP BY file_path, arrived_at),
r AS (
  SELECT *, CASE
    WHEN NOT (regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL)
      THEN 'bad_day_dir'
    WHEN NOT suffix(name, '.ll') THEN 'bad_extension'
    WHEN NOT (regexp_full_match(stem, '[0-9]{12}')
              AND try_strptime(stem, '%Y%m%d%H%M') IS NOT NULL) THEN 'bad_stamp'
    WHEN substr(stem, 1, 8) <> day THEN 'day_mismatch' END AS reason
  FROM d)
SELECT file_path, arrived_at, lines, reason FROM r WHERE reason IS NOT NULL
"""

#: Lines that occur more than once in the same daily file.
EXACT_DUPLICATE_LINES_SQL = """
SELECT day_file, line, count(*) AS copies FROM daily_lines
GROUP BY day_file, line HAVING count(*) > 1
"""

#: Snapshot rows of valid day directories with their directory parts and stamp.
READ_SNAPSHOTS_SQL = """
SELECT split_part(file_path, '/', 1) AS dirDay, split_part(file_path, '/', 2) AS catId,
       replace(string_split(file_path, '/')[-1], '.ll', '') AS stamp,
       line_no, raw, arrived_at
FROM snapshot_lines
WHERE regexp_full_match(split_part(file_path, '/', 1), '[0-9]{8}')
  AND try_strptime(split_part(file_path, '/', 1), '%Y%m%d') IS NOT NULL
"""

#: Deliveries arriving more than 60 minutes after the UTC time in their file stem.
LATE_FILE_REPORT_SQL = """
WITH d AS (
  SELECT file_path, arrived_at, count(*) AS lines,
         replace(string_split(file_path, '/')[-1], '.ll', '') AS stem
  FROM snapshot_lines GROUP BY file_path, arrived_at),
s AS (
  SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]{12}')
                 THEN try_strptime(stem, '%Y%m%d%H%M') END AS stamp_local
  FROM d)
SELECT file_path, arrived_at, timezone('UTC', stamp_local) AS stamp_time,
       CAST(floor((epoch(arrived_at) - epoch(stamp_local)) / 60) AS BIGINT) AS delay_minutes,
       lines
FROM s
WHERE stamp_local IS NOT NULL AND epoch(arrived_at) - epoch(stamp_local) > 3600
"""
