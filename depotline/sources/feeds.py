"""Readers for landed feeds.

``landed_table`` reads feed rows that were already parsed into Parquet with
their landing date and source file.  ``read_csv_feed`` and
``read_json_feed`` read the landing files themselves with the declared
schema, and ``read_landing`` picks a day's dated folder or falls back to
the feed's base folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "mode": "PERMISSIVE",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "timeZone": "UTC",
    "enableDateTimeParsingFallback": "false",
}


def landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_feed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                  fail_fast: bool = False) -> DataFrame:
    """Headed CSV with the declared schema; an empty field is NULL.

    The header is checked against the schema (``enforceSchema=false``), so a
    file whose columns drifted fails the read instead of binding values to
    the wrong columns.
    """
    opts = dict(_COMMON, header="true", enforceSchema="false", quote='"', escape='"')
    if fail_fast:
        opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)


def read_json_feed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   fail_fast: bool = False) -> DataFrame:
    """One JSON object per line with the declared schema."""
    opts = dict(_COMMON)
    if fail_fast:
        opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).json(path)


def read_landing(spark: SparkSession, base: str, schema: T.StructType, file_format: str,
                 as_of: dt.date) -> tuple[DataFrame, bool]:
    """Read ``base/<yyyy-MM-dd>`` for ``as_of``, else the files directly in ``base``.

    Returns the rows and whether the base folder was used.  Only a missing
    dated folder triggers the fallback; both paths use the same options and
    neither reads subfolders.  Formats other than csv and json raise
    ``ValueError``.
    """
    readers = {"csv": read_csv_feed, "json": read_json_feed}
    if file_format not in readers:
        raise ValueError(f"unsupported landing format: {file_format}")
    reader = readers[file_format]
    dated = f"{base.rstrip('/')}/{as_of.isoformat()}"
    try:
        df = reader(spark, dated, schema)
        df.schema  # resolves the path now
        return df, False
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    pattern = f"{base.rstrip('/')}/*.{file_format}"
    return reader(spark, pattern, schema), True


def with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_path"))
