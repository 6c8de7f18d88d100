"""Tables that the text operators read, and tables that they set down on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and go on from there.

    What follows neither repeats the work nor depends on the executors that did it.
    Spark deletes the files with the DataFrame if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores before it where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
