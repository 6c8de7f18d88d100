"""Readers for the raw tables of the workload, stored as Parquet.

* ``snapshot_lines``  one row per line of a snapshot file (file_path, line_no, raw, arrived_at)
* ``daily_lines``     one row per line of a compacted daily file (day_file, line)
* ``report_lines``    one row per line of a JSON Lines report file (report_file, line)
* ``followed_lines``  one row per line of a daily file whose scraper follows auctions to their close

Reading with an explicit schema avoids a footer-inference pass and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "snapshot_lines": "file_path string, line_no int, raw string, arrived_at timestamp",
    "daily_lines": "day_file string, line string",
    "report_lines": "report_file string, line string",
    "followed_lines": "day_file string, line string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "snapshot_lines")


def daily_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "daily_lines")


def report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "report_lines")


def followed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "followed_lines")
