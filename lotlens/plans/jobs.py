"""End-to-end jobs: read, transform, write.

Each job reads its inputs by path, builds one plan from the operators and
writes its outputs with dynamic partition overwrite, so a rerun over the same
input rewrites the same partitions with the same rows and touches nothing else.

* :func:`compact_snapshot_tree`  snapshot lines -> daily lines (appending)
* :func:`recover_misfiled`       misfiled snapshots -> daily lines of the day they were taken
* :func:`run_daily_reports`      daily lines -> the three named reports
* :func:`snapshots_to_reports`   new snapshots -> daily lines -> reports of touched days
* :func:`nightly_refresh`        all of the above for new snapshots, plus trees and the stored history
* :func:`follow_nightly`         the same for a tree of snapshot files, which can be archived once merged
* :func:`run_history`            stored reports -> per-category history
* :func:`upsert_history`         new report files -> merged history table
* :func:`run_conversion`         stored reports -> one named document per day
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import history as Hi
from lotlens.operators import listings as L
from lotlens.operators import reports as R
from lotlens.operators import snapshots as Sn
from lotlens.operators.hierarchy import category_trees
from lotlens.sources import reports as Rp
from lotlens.sources import sinks
from lotlens.sources.snapshot_files import snapshot_tree_stream
from lotlens.streaming.batch_table import BatchTable, path_exists

#: Log of merged snapshot files within the folder of daily files; totals of each daily file within that of reports.
MERGED = "_merged"
TOTALS = "_totals"


def read_daily_lines(spark: SparkSession, path: str) -> DataFrame:
    """Daily lines as ``day_file, line``, from either layout.

    The folder holds what :func:`lotlens.sources.sinks.write_daily_lines` wrote, or
    plain files named by their day; files in other subfolders are left out. A
    folder that does not exist gives no rows.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], "day_file string, line string")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    if any(name.startswith("day=") for name in names):
        df = spark.read.schema("value string, day string, batch string").option("lineSep", "\n").text(path)
        return df.select(F.col("day").alias("day_file"), F.col("value").alias("line"))
    if not any(not name.startswith(("_", ".")) for name in names):
        return spark.createDataFrame([], "day_file string, line string")
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("day_file"),
                                        F.col("value").alias("line"))


def new_batches(snapshots: DataFrame, log_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The snapshot files that no earlier run has merged, as ``(batch name, rows)``.

    A batch's files are noted in ``log_dir`` before it is given out, and the batch counts as done once the caller asks
    for the next. One that a stop left undone comes first, with the same name and files, so that it replaces what it had
    written. Files are known by their path: a path merged once adds nothing later, whatever it then holds.
    """
    spark = snapshots.sparkSession
    files = BatchTable(spark, f"{log_dir}/files", "file_path string, batch bigint")
    done = BatchTable(spark, f"{log_dir}/done", "batch bigint", lambda rows: rows.agg(F.max("batch").alias("batch")))

    def finish(batch: int) -> None:
        done.write(spark.range(batch, batch + 1, numPartitions=1).select(F.col("id").alias("batch")), batch)

    batch = files.latest()
    if batch > done.latest():
        yield f"{batch:06d}", snapshots.join(files.batch(batch), "file_path", "left_semi")
        finish(batch)
    batch += 1
    fresh = snapshots.select("file_path").distinct().join(files.rows(), "file_path", "left_anti")
    files.write(fresh.withColumn("batch", F.lit(batch)), batch)
    if files.batch(batch).take(1):
        yield f"{batch:06d}", snapshots.join(files.batch(batch), "file_path", "left_semi")
        finish(batch)


def _merge(snapshots: DataFrame, batch: str, daily_out: str, quarantine_out: str | None) -> None:
    """Add one batch to the daily files and the quarantine."""
    sinks.write_daily_lines(Sn.compact_snapshots(snapshots), daily_out, batch)
    if quarantine_out:
        sinks.write_table(Sn.snapshot_quarantine(snapshots).withColumn("batch", F.lit(batch)),
                          quarantine_out, partition_by=["batch"])


def _parts(spark: SparkSession, daily_dir: str, day: str = "*", batch: str = "*") -> dict[str, dict[str, int]]:
    """The batches that daily files consist of, by day, each with the time at which it was written last."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{daily_dir}/day={day}/batch={batch}/part-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, dict[str, int]] = {}
    for file in fs.globStatus(pattern) or ():
        day, batch = (part.partition("=")[2] for part in file.getPath().toString().split("/")[-3:-1])
        times = found.setdefault(day, {})
        times[batch] = max(times.get(batch, 0), file.getModificationTime())
    return found


def compact_snapshot_tree(snapshots: DataFrame, daily_out: str,
                          quarantine_out: str | None = None) -> None:
    """Stamp snapshot lines and add them to their day's daily files.

    Files under invalid day directories are listed in ``quarantine_out`` instead. The input files are left in place;
    a log beside the daily files tells which of them are merged, so each is added once however often it is passed.
    """
    for batch, rows in new_batches(snapshots, f"{daily_out}/{MERGED}"):
        _merge(rows, batch, daily_out, quarantine_out)


def recover_misfiled(snapshots: DataFrame, daily_out: str, quarantine_out: str) -> DataFrame:
    """Add the lines of misfiled snapshots to the daily files of the day they were taken.

    ``snapshots`` must be the whole tree, as a file may also lie where it belongs. Recovered lines are
    one batch of their own, so a rerun replaces them. Files that stay out are listed in ``quarantine_out``.
    Returns the recovered lines ``file_path, day, line``.
    """
    lines = Sn.recovered_lines(snapshots)
    sinks.write_daily_lines(lines, daily_out, "recovered")
    left = Sn.snapshot_quarantine(snapshots).join(
        Sn.recoverable_files(snapshots), ["file_path", "arrived_at"], "left_anti")
    sinks.write_table(left, quarantine_out)
    return lines


def run_daily_reports(lines: DataFrame, out: str, rejected_out: str | None = None, on_error: str = "fail",
                      covered: Collection[str] = (), parts: dict[str, list[str]] | None = None) -> DataFrame:
    """Daily lines (``day_file, line``) to the three named reports under ``out``.

    The reports of every daily file present in ``lines`` are rewritten, so ``lines``
    must hold all lines of those files. Only for the daily files in ``covered`` they add to what is stored. ``parts``
    is noted with the totals of each daily file, as is a column ``new`` of ``lines``, for the days it is true of. With
    ``on_error="skip"``, rejected lines are written to ``rejected_out``, by daily file as well. Returns the reports.
    """
    spark = lines.sparkSession
    if "new" not in lines.columns:
        lines = lines.withColumn("new", F.lit(True))
    parsed = None
    if rejected_out and on_error == "skip":
        parsed = L.parse_or_reject(lines, keep=["day_file", "new"]) \
            .select("day_file", "new", "line", "reason", "dayDate", "cat", "bid", "priceInfo").persist()
        listings = parsed.where(F.col("reason").isNull())
    else:
        listings = L.parse_listings(lines, on_error=on_error, keep=["day_file", "new"])
    try:
        if parsed:
            rejected = parsed.where(F.col("reason").isNotNull()).select("day_file", "line", "reason")
            if covered and path_exists(spark, rejected_out):
                stored = spark.read.schema("line string, reason string, day_file string").parquet(rejected_out)
                rejected = rejected.unionByName(stored.where(F.col("day_file").isin([*covered])))
            sinks.write_table(rejected.hint("rebalance", "day_file"), rejected_out, partition_by=["day_file"])
        totals = R.daily_reports(listings.withColumnRenamed("day_file", "fileDay"), by=("fileDay", "new"))
        if covered:
            stored = _totals(spark, out).where(F.col("fileDay").isin([*covered]))
            totals = totals.unionByName(stored.withColumn("new", F.lit(False)).drop("parts"))
        noted = F.from_json(F.lit(json.dumps(parts or {})), "map<string,array<string>>")
        files = _store_reports(_added_up(totals, "fileDay", new=F.bool_or("new"))
                               .withColumn("parts", noted[F.col("fileDay")]), out)
    finally:
        if parsed:
            parsed.unpersist()
    return stored_reports(spark, out, files)


def _totals(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Report rows of every daily file, with the parts of it that they cover and whether the last of these added to them."""
    schema = "report string, dayDate string, cat string, amount bigint, value double, new boolean, parts array<string>, " \
        "fileDay string"
    path = f"{reports_dir}/{TOTALS}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _store_reports(totals: DataFrame, out: str) -> list[str]:
    """Replace the totals of the daily files in ``totals``, then write their reports from these; returns the files."""
    totals = totals.persist()
    try:
        files = [row.fileDay for row in totals.select("fileDay").distinct().collect()]
        sinks.write_table(totals.repartition("fileDay"), f"{out}/{TOTALS}", partition_by=["fileDay"])
    finally:
        totals.unpersist()
    if files:
        stored = _totals(totals.sparkSession, out).where(F.col("fileDay").isin(files))
        sinks.write_reports(stored.drop("new", "parts"), out)
    return files


def _added_up(rows: DataFrame, *by: str, **more: Column) -> DataFrame:
    """Report rows added up by ``by`` and their own keys; ``more`` are further aggregates."""
    return rows.groupBy(*by, "report", "dayDate", "cat").agg(
        F.sum("amount").alias("amount"), Hi.exact_sum("value").alias("value"), *[c.alias(n) for n, c in more.items()])


def stored_reports(spark: SparkSession, reports_dir: str, files: list[str]) -> DataFrame:
    """The reports of some daily files, as stored: ``report, dayDate, cat, amount, value`` over all of these files."""
    return _added_up(_totals(spark, reports_dir).where(F.col("fileDay").isin(files)))


def _report_batch(snapshots: DataFrame, batch: str, daily_dir: str, reports_out: str,
                  quarantine_out: str | None) -> tuple[list[str], list[str]]:
    """Merge one batch and bring the reports of the daily files it touched up to date.

    Only lines that the stored totals of a daily file do not cover are parsed, as a rule those of the batch. A
    file is counted anew if a part of it was replaced, or if the batch is one that a stop left undone. Returns the daily
    files and the days of the batch's listings.
    """
    spark = snapshots.sparkSession
    repeated = bool(_parts(spark, daily_dir, batch=batch))
    _merge(snapshots, batch, daily_dir, quarantine_out)
    touched = sorted(_parts(spark, daily_dir, batch=batch))
    if not touched:
        return [], []
    rejected_out = f"{reports_out}/_rejected" if quarantine_out else None
    # a part is known by its name, its time and whether its rejected lines are stored
    marks = {day: {f"{part} {time} {bool(rejected_out)}": part for part, time in parts.items()}
             for day, parts in _parts(spark, daily_dir, f"{{{','.join(touched)}}}").items()}
    totals = _totals(spark, reports_out).where(F.col("fileDay").isin(touched))
    stored = {} if repeated else {row.fileDay: set(row.parts or ())
                                  for row in totals.select("fileDay", "parts").distinct().collect()}
    covered = {day: parts for day, parts in stored.items() if parts and parts <= marks[day].keys()}
    fresh = [f"{daily_dir}/day={day}/batch={part}" for day, parts in marks.items()
             for mark, part in parts.items() if mark not in covered.get(day, ())]
    lines = spark.read.schema("line string, day string, batch string").option("lineSep", "\n") \
        .option("basePath", daily_dir).text(fresh) \
        .select(F.col("day").alias("day_file"), "line", (F.col("batch") == batch).alias("new"))
    run_daily_reports(lines, reports_out, rejected_out, "skip", covered, {day: sorted(m) for day, m in marks.items()})
    days = _totals(spark, reports_out).where(F.col("fileDay").isin(touched) & F.col("new") & F.col("dayDate").isNotNull())
    return touched, sorted(row.dayDate for row in days.select("dayDate").distinct().collect())


def snapshots_to_reports(snapshots: DataFrame, daily_dir: str, reports_out: str,
                         quarantine_out: str | None = None) -> DataFrame:
    """Add new snapshots to the daily files, then rebuild the reports of every daily file that received lines.

    Returns the reports over all lines of these daily files; snapshots merged earlier touch none.
    """
    touched: list[str] = []
    for batch, rows in new_batches(snapshots, f"{daily_dir}/{MERGED}"):
        touched += _report_batch(rows, batch, daily_dir, reports_out, quarantine_out)[0]
    return stored_reports(snapshots.sparkSession, reports_out, touched)


def refresh_days(spark: SparkSession, reports_dir: str, history_dir: str, documents_out: str,
                 days: list[str] | None = None) -> None:
    """Bring some days (default: all that have reports) of the history and the category trees up to date.

    They come from the stored totals of the daily files, whichever of them hold listings of these days.
    """
    wanted = F.col("dayDate").isNotNull() if days is None else F.col("dayDate").isin(days)
    reports = _added_up(_totals(spark, reports_dir).where(wanted)).persist()
    try:
        sinks.write_table(Hi.category_history(reports, Hi.TX_BY_MAIN_CAT), history_dir, partition_by=["dayDate"])
        sinks.write_documents(category_trees(Hi.category_history(reports, R.REPORT_NAMES[2])), documents_out)
    finally:
        reports.unpersist()


def merge_night(snapshots: DataFrame, daily_dir: str, reports_dir: str, history_dir: str,
                documents_out: str, quarantine_out: str) -> list[str]:
    """Everything of :func:`nightly_refresh`; returns the days of the listings that were new."""
    affected: set[str] = set()
    for batch, rows in new_batches(snapshots, f"{daily_dir}/{MERGED}"):
        _, days = _report_batch(rows, batch, daily_dir, reports_dir, quarantine_out)
        if days:
            refresh_days(rows.sparkSession, reports_dir, history_dir, documents_out, days)
        affected |= set(days)
    return sorted(affected)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The stored history ``cat, dayDate, amount, value``."""
    return (spark.read.schema("cat string, amount bigint, value double, dayDate string").parquet(history_dir)
            .select(*Hi.HISTORY_COLUMNS))


def nightly_refresh(snapshots: DataFrame, daily_dir: str, reports_dir: str, history_dir: str,
                    documents_out: str, quarantine_out: str) -> DataFrame:
    """The whole nightly run: new snapshots to daily files, reports, category trees and the long history.

    ``snapshots`` may be the whole tree every night: files merged earlier are skipped. Only new lines are
    parsed, their counts are added to those of their daily files, and only days with new listings are rewritten in the history and get a new tree. A
    listing counts under its own date, whichever file holds it. A run that stopped is finished by the next. Returns
    the history.
    """
    merge_night(snapshots, daily_dir, reports_dir, history_dir, documents_out, quarantine_out)
    return read_history(snapshots.sparkSession, history_dir)


def follow_nightly(spark: SparkSession, root: str, checkpoint_dir: str, daily_dir: str, reports_dir: str,
                   history_dir: str, documents_out: str, quarantine_out: str, archive_dir: str | None = None,
                   files_per_batch: int = 100_000) -> None:
    """:func:`nightly_refresh` for the snapshot files under ``root`` that came since the last run.

    Spark lists the tree and remembers in ``checkpoint_dir`` what it has read. With ``archive_dir``, it moves files there
    after their batch is done; those of a run's last batch may stay until the next run.
    """
    def night(rows: DataFrame, _: int) -> None:
        merge_night(rows, daily_dir, reports_dir, history_dir, documents_out, quarantine_out)

    stream = snapshot_tree_stream(spark, root, files_per_batch, archive_dir)
    stream.writeStream.foreachBatch(night).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start().awaitTermination()


def run_history(spark: SparkSession, report_paths: str | list[str], out: str,
                days: int | None = None) -> DataFrame:
    """Stored ``transactionsByMainCat`` reports to per-category history lists."""
    reports = Rp.read_report_files(spark, report_paths)
    history = Hi.category_history(reports)
    if days:
        history = Hi.last_n_days(history, days)
    series = Hi.series_by_category(history)
    sinks.write_table(series, out)
    return series


def upsert_history(spark: SparkSession, new_report_paths: str | list[str],
                   history_dir: str) -> None:
    """Merge new report files into a stored history table partitioned by day.

    Only the days present in the new files are rewritten; a rerun with the same
    files gives the same table.
    """
    update = Hi.category_history(Rp.read_report_files(spark, new_report_paths))
    sinks.write_table(update, history_dir, partition_by=["dayDate"])


def run_conversion(spark: SparkSession, report_paths: str | list[str], out: str,
                   converter: Callable[[DataFrame], DataFrame] = category_trees,
                   report: str = "transactionsBy3Cat") -> DataFrame:
    """Apply a converter (report rows -> ``name, json``) and write each document.

    Of a folder with several reports, only the files of ``report`` are read.
    """
    rows = Rp.read_report_files(spark, report_paths, report=report)
    docs = converter(rows)
    sinks.write_documents(docs, out)
    return docs


def register_views(listings: DataFrame, reports: DataFrame | None = None) -> None:
    """Expose ``listingByCat``, ``transaction`` and ``transactions`` to Spark SQL."""
    R.listing_categories(listings).createOrReplaceTempView("listingByCat")
    R.to_transactions(listings).createOrReplaceTempView("transaction")
    if reports is not None:
        reports.createOrReplaceTempView("transactions")
