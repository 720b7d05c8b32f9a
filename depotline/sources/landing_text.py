"""Parse landed file text (one row per line) into typed feed rows.

Each landed line is one row of ``landing_lines`` (source_file, line_no,
landing_date, feed, line), so parsing is a projection over lines that runs
in every task without reading a file whole.  CSV fields are split with
``from_csv`` and JSON objects parsed once into a VARIANT; every value is
then typed by the declared rules below, which are stricter than Spark's
file readers (those accept ``+7`` as a bigint, quoted numbers as decimals,
and round extra decimal places):

* bigint: an optional minus sign and digits (JSON: an integer token);
* decimal(12,4): a number whose value fits exactly (JSON: a number token);
* date: ``yyyy-MM-dd`` naming a real day (JSON: a string);
* timestamp: ``yyyy-MM-dd HH:mm:ss`` read as UTC (JSON: a string);
* string: kept exactly as written (JSON: a string).

A value that does not fit is NULL; the other fields of its line are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.schemas import SHIPPING, STOCK

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BIGINT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

STOCK_HEADER = ",".join(STOCK.columns)


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def typed_from_text(text: Column, data_type: T.DataType) -> Column:
    """Type a text field by the declared rules; anything that does not fit is NULL."""
    if isinstance(data_type, T.LongType):
        return F.when(text.rlike(BIGINT_PATTERN), text.try_cast("bigint"))
    if isinstance(data_type, T.DecimalType):
        exact = text.try_cast(T.DecimalType(38, 18))
        fitted = text.try_cast(data_type)
        return F.when(text.rlike(DECIMAL_PATTERN) & (fitted == exact), fitted)
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if isinstance(data_type, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return text


# -- stock CSV ---------------------------------------------------------------------------------

def stock_headers(lines: DataFrame) -> DataFrame:
    """One row per landed stock file with its header check.

    ``columns_found`` counts the comma-separated names; ``mismatched_positions``
    lists the 1-based positions up to 15 whose name differs from the declared
    column or is missing.
    """
    names = F.split(F.col("line"), ",")
    declared = F.array(*[F.lit(c) for c in STOCK.columns])
    positions = F.sequence(F.lit(1), F.lit(len(STOCK.columns)))
    mismatched = F.filter(positions, lambda p: (p > F.size(names)) | (
        F.element_at(names, p) != F.element_at(declared, p)))
    heads = lines.filter((F.col("feed") == STOCK.name) & (F.col("line_no") == 1))
    return heads.select(
        "source_file",
        F.size(names).cast("long").alias("columns_found"),
        mismatched.alias("mismatched_positions"),
    ).withColumn("header_ok", (F.col("columns_found") == len(STOCK.columns))
                 & (F.size("mismatched_positions") == 0))


def rejected_stock_files(lines: DataFrame) -> DataFrame:
    """Stock files whose header drifted, with the reason."""
    heads = stock_headers(lines)
    reason = F.concat(F.lit("header mismatch at positions "),
                      F.array_join(F.transform("mismatched_positions", lambda p: p.cast("string")), ","),
                      F.lit("; columns found "), F.col("columns_found").cast("string"))
    return heads.filter(~F.col("header_ok")).select("source_file", reason.alias("reason"))


def parse_stock_csv(lines: DataFrame) -> DataFrame:
    """Rows of accepted stock files, typed by the declared schema, with source_file and line_no."""
    stock = lines.filter(F.col("feed") == STOCK.name)
    accepted = stock_headers(lines).filter("header_ok").select("source_file")
    data = stock.filter((F.col("line_no") > 1) & ~_blank(F.col("line"))).join(F.broadcast(accepted), "source_file", "left_semi")
    text_schema = ", ".join(f"`{c}` string" for c in STOCK.columns)
    fields = F.from_csv(F.col("line"), text_schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = data.select("source_file", "line_no", fields.alias("_f"))
    return parsed.select(
        *[typed_from_text(F.col(f"_f.{f.name}"), f.dataType).alias(f.name) for f in STOCK.schema.fields],
        "source_file", "line_no")


# -- shipping JSON -----------------------------------------------------------------------------

def _value_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level JSON value: NULL when absent, VOID for JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def typed_from_variant(v: Column, name: str, data_type: T.DataType) -> Column:
    """Type one JSON value by the declared rules; anything that does not fit is NULL."""
    kind = _value_type(v, name)
    path = f"$.{name}"
    text = F.try_variant_get(v, path, "string")
    if isinstance(data_type, T.LongType):
        return F.when(kind == "BIGINT", F.try_variant_get(v, path, "bigint"))
    if isinstance(data_type, T.DecimalType):
        number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT")
        fitted = F.try_variant_get(v, path, data_type.simpleString())
        exact = F.try_variant_get(v, path, "decimal(38,18)")
        return F.when(number & (fitted == exact), fitted)
    if isinstance(data_type, (T.DateType, T.TimestampType)):
        return F.when(kind == "STRING", typed_from_text(text, data_type))
    return F.when(kind == "STRING", text)


def _json_object(line: Column) -> Column:
    """The line's value if it is one complete JSON object, else NULL.

    The parser stops after the first value, so whatever follows it on the
    line shows only when the line is also parsed as a list item and as a
    field's value.
    """
    v = F.try_parse_json(line)
    whole = (F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull())
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & whole, v)


def parse_shipping_json(lines: DataFrame) -> DataFrame:
    """One row per non-blank shipping line, typed by the declared schema.

    A line that is not one JSON object gives all-NULL feed columns and
    ``corrupt = true``.  Unknown keys are ignored.
    """
    data = lines.filter((F.col("feed") == SHIPPING.name) & ~_blank(F.col("line")))
    parsed = data.select("source_file", "line_no", _json_object(F.col("line")).alias("_v"))
    return parsed.select(
        *[typed_from_variant(F.col("_v"), f.name, f.dataType).alias(f.name) for f in SHIPPING.schema.fields],
        "source_file", "line_no", F.col("_v").isNull().alias("corrupt"))


def malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Shipping lines that are broken or drift from the declared schema, with their problems and text.

    Problems, in order: ``not_json`` (alone), ``unknown_key``, ``missing_key``,
    then ``bad_value:<column>`` for each present, non-NULL value that does
    not fit its column.
    """
    data = lines.filter((F.col("feed") == SHIPPING.name) & ~_blank(F.col("line")))
    v = F.col("_v")
    declared = F.array(*[F.lit(c) for c in SHIPPING.columns])
    keys = F.col("_keys")
    unknown = F.exists(keys, lambda k: ~F.array_contains(declared, k))
    missing = F.exists(declared, lambda c: ~F.array_contains(keys, c))
    bad = [F.when(~_value_type(v, f.name).isin("VOID") & (typed_from_variant(v, f.name, f.dataType).isNull()),
                  F.lit(f"bad_value:{f.name}")) for f in SHIPPING.schema.fields]
    problems = F.when(v.isNull(), F.array(F.lit("not_json"))).otherwise(
        F.filter(F.array(F.when(unknown, F.lit("unknown_key")), F.when(missing, F.lit("missing_key")), *bad),
                 lambda p: p.isNotNull()))
    parsed = data.select("source_file", "line_no", "line", _json_object(F.col("line")).alias("_v"))
    parsed = parsed.withColumn("_keys", F.coalesce(F.json_object_keys("line"), F.array().cast("array<string>")))
    return (parsed.select("source_file", "line_no", "line", problems.alias("problems"))
            .filter(F.size("problems") > 0))
