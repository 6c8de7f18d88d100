"""JSON Lines reports: reading, validating and writing.

A report line is one JSON object such as::

    {"dayDate":"20240105","cat":"home-garden|tools","amount":12,"value":345.5}

Old report files are dirty: numbers written as ``12.0``, quoted or missing
values, extra fields, reversed key order, truncated lines. Each line is parsed
once into a VARIANT, which keeps the JSON type of every field, so a number
written as text is told apart from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.columns import project_once
from lotlens.functions.text import java_trim

REPORT_FIELDS = ("dayDate", "cat", "amount", "value")
LISTINGS_REPORT = "listingsByMainCat"
REPORT_SCHEMA = "report string, dayDate string, cat string, amount bigint, value double"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _is_string(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def with_report_parse(lines: DataFrame, line_col: str = "line",
                      report: Column | None = None) -> DataFrame:
    """Parse every line; adds typed ``dayDate, cat, amount, value`` and ``reason``
    (null for a clean line). ``report`` is the report name of each line."""
    # inside brackets, text after the object or a second object shows: the parse fails or finds two
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    df = project_once(lines, _all=whole)
    alone = F.try_variant_get(F.col("_all"), "$[1]", "variant").isNull() \
        & java_trim(F.col(line_col)).endswith("}")
    df = df.withColumn("_v", F.when(alone, F.try_variant_get(F.col("_all"), "$[0]", "variant")))
    df = df.select(
        "*",
        _json_type(F.col("_v")).alias("_t"),
        _json_type(_field(F.col("_v"), "dayDate")).alias("_t_day"),
        _json_type(_field(F.col("_v"), "cat")).alias("_t_cat"),
        _json_type(_field(F.col("_v"), "amount")).alias("_t_amount"),
        _json_type(_field(F.col("_v"), "value")).alias("_t_value"),
        F.try_variant_get(F.col("_v"), "$.amount", "decimal(38,10)").alias("_amount"),
        F.json_object_keys(F.col(line_col)).alias("_keys"),
    )
    integral = F.coalesce(F.col("_amount") == F.floor(F.col("_amount")), F.lit(False))
    amount_ok = _is_number(F.col("_t_amount")) & integral \
        & F.col("_amount").try_cast("bigint").isNotNull()
    fields_ok = _is_string(F.col("_t_day")) & _is_string(F.col("_t_cat")) & amount_ok
    is_object = F.coalesce(F.col("_t").startswith("OBJECT"), F.lit(False))
    report_name = report if report is not None else F.lit(None).cast("string")
    extra = F.exists(F.col("_keys"), lambda k: ~k.isin(*REPORT_FIELDS))
    reason = (F.when(java_trim(F.col(line_col)) == "", F.lit("empty"))
              .when(~is_object, F.lit("not_json"))
              .when(~fields_ok, F.lit("bad_field"))
              .when(F.coalesce(report_name != LISTINGS_REPORT, F.lit(True))
                    & ~_is_number(F.col("_t_value")), F.lit("value_missing"))
              .when(F.coalesce(extra, F.lit(False)), F.lit("extra_field")))
    return df.select(
        *lines.columns,
        report_name.alias("_report"),
        F.when(fields_ok, F.try_variant_get(F.col("_v"), "$.dayDate", "string")).alias("_day"),
        F.when(fields_ok, F.try_variant_get(F.col("_v"), "$.cat", "string")).alias("_cat"),
        F.when(fields_ok, F.col("_amount").try_cast("bigint")).alias("_amt"),
        F.when(_is_number(F.col("_t_value")),
               F.try_variant_get(F.col("_v"), "$.value", "double")).alias("_val"),
        (is_object & fields_ok).alias("_valid"),
        reason.alias("reason"),
    )


def report_name_from_path(path: Column) -> Column:
    """The report name in ``reports/<yyyyMMdd>/<report name>/<run file>.json``."""
    return F.get(F.split(path, "/"), 2)


def read_reports(report_lines: DataFrame) -> DataFrame:
    """Valid report lines of ``report_file, line`` rows as ``report, dayDate, cat,
    amount, value`` (repeats kept). ``value`` is null unless it is a JSON number."""
    parsed = with_report_parse(report_lines, "line",
                               report_name_from_path(F.col("report_file")))
    return parsed.where(F.col("_valid")).select(
        F.col("_report").alias("report"), F.col("_day").alias("dayDate"),
        F.col("_cat").alias("cat"), F.col("_amt").alias("amount"),
        F.col("_val").alias("value"))


def report_line_quarantine(report_lines: DataFrame) -> DataFrame:
    """Report lines that cannot be read or carry a doubtful value, with the reason."""
    parsed = with_report_parse(report_lines, "line",
                               report_name_from_path(F.col("report_file")))
    return parsed.where(F.col("reason").isNotNull()).select("report_file", "line", "reason")


def read_report_files(spark: SparkSession, paths: str | list[str],
                      report: str | None = None) -> DataFrame:
    """Read JSON Lines report files by path or glob as one typed table.

    Each line is validated as in :func:`read_reports`. The report name is the path
    segment that names a known report. With ``report``, only files of that name are
    read, and files whose path names none are taken to be of it.
    """
    from lotlens.operators.reports import REPORT_NAMES
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (spark.read.format("text").option("recursiveFileLookup", "true").load(paths)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")))
    named = F.filter(F.split(F.col("_path"), "/"), lambda s: s.isin(*REPORT_NAMES))
    name = F.coalesce(F.try_element_at(named, F.lit(-1)), F.lit(report))
    if report is not None:
        raw = raw.where(name == report)
    parsed = with_report_parse(raw, "line", name)
    return parsed.where(F.col("_valid")).select(
        F.col("_report").alias("report"), F.col("_day").alias("dayDate"),
        F.col("_cat").alias("cat"), F.col("_amt").alias("amount"),
        F.col("_val").alias("value"))
