"""Daily ingestion: parse the landed files, stamp, deduplicate and store them in the raw tables, and check the load.

``python -m depotline.plans.ingest --landing DIR --tables DIR --day DAY`` loads
both feeds, prints the report and exits with status 1 unless both succeed.

Each feed loads independently; a failure of one does not stop the other.
Landed text is parsed once: the parsed rows are written, then counted and
loaded from there.  Checks read the stored load.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import traceback
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.config import RunConfig, ingestion_time, nightly
from depotline.operators.audit import add_audit_columns
from depotline.plans.raw import store_loads
from depotline.schemas import SHIPPING, STOCK, FeedSpec
from depotline.sources import landing_text
from depotline.sources.landing_files import files_by_day, read_lines
from depotline.sources.tables import TableStore


@dataclass
class BatchReport:
    feed: str
    process_date: dt.date
    rows_read: int = 0
    duplicates_removed: int = 0
    rows_ingested: int = 0
    null_rate_issues: int = 0
    rejected_files: int = 0
    corrupt_lines: int = 0
    status: str = "SUCCESS"
    issues: list[str] = field(default_factory=list)
    error: str | None = None


def load_batch(store: TableStore, spec: FeedSpec, rows: DataFrame, ingestion_date: dt.date,
               report: BatchReport, threshold: float = 0.05, ingested_at: dt.datetime | None = None) -> None:
    """Stamp, deduplicate, store and check one batch of feed rows; an empty batch leaves an empty load."""
    stamped = add_audit_columns(rows.select(*spec.columns), spec.name, ingestion_date,
                                ingested_at or ingestion_time(ingestion_date))
    load = store_loads(store, spec, stamped, [ingestion_date])
    stats = load.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.checked_columns]).first()
    report.rows_ingested = stats["n"]
    report.duplicates_removed = report.rows_read - report.rows_ingested
    if report.rows_ingested == 0:
        report.null_rate_issues += 1
        report.issues.append("empty batch")
    for c in spec.checked_columns:
        if stats[c] > threshold * report.rows_ingested:
            report.null_rate_issues += 1
            report.issues.append(f"null rate of {c} is {stats[c] / report.rows_ingested:.2%}")


def ingest_stock_lines(store: TableStore, lines: DataFrame, cfg: RunConfig) -> BatchReport:
    """Load the landed stock CSV lines of ``cfg.as_of``; files with a drifted header are rejected."""
    report = BatchReport(STOCK.name, cfg.as_of)
    day = lines.filter(F.col("landing_date") == F.lit(cfg.as_of))
    rejected = store.write(landing_text.rejected_stock_files(day), f"rejected_{STOCK.name}_{cfg.as_of:%Y%m%d}")
    # Files, not rows: a landing holds few enough of them to name each in the report.
    reasons = [f"rejected {r['source_file']}: {r['reason']}" for r in rejected.orderBy("source_file").collect()]
    report.rejected_files = len(reasons)
    report.issues += reasons
    parsed = store.write(landing_text.parse_stock_csv(day), f"parsed_{STOCK.name}_{cfg.as_of:%Y%m%d}")
    report.rows_read = parsed.count()
    load_batch(store, STOCK, parsed, cfg.as_of, report, cfg.null_rate_threshold)
    return report


def ingest_shipping_lines(store: TableStore, lines: DataFrame, cfg: RunConfig) -> BatchReport:
    """Load the landed shipping JSON lines of ``cfg.as_of``; corrupt lines are counted and set aside."""
    report = BatchReport(SHIPPING.name, cfg.as_of)
    day = lines.filter(F.col("landing_date") == F.lit(cfg.as_of))
    parsed = store.write(landing_text.parse_shipping_json(day), f"parsed_{SHIPPING.name}_{cfg.as_of:%Y%m%d}")
    counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if("corrupt").alias("bad")).first()
    report.rows_read, report.corrupt_lines = counts["n"], counts["bad"]
    if report.corrupt_lines:
        report.issues.append(f"{report.corrupt_lines} corrupt lines")
    load_batch(store, SHIPPING, parsed.drop("corrupt"), cfg.as_of, report, cfg.null_rate_threshold)
    return report


REPORT_SCHEMA = ("feed string, process_date date, rows_read bigint, duplicates_removed bigint, "
                 "rows_ingested bigint, null_rate_issues bigint, rejected_files bigint, status string, "
                 "overall_status string, issues array<string>, error string")


def ingest_daily_feeds(spark: SparkSession, store: TableStore, lines: DataFrame | None, cfg: RunConfig,
                       loaders=None) -> DataFrame:
    """Load both landed feeds for ``cfg.as_of`` and return one run-report row per feed.

    A feed whose load raises is reported FAILED and the other still loads;
    ``overall_status`` is SUCCESS only when both succeed.  ``issues`` lists
    warnings (null rates, empty batches, corrupt lines, rejected files) and
    ``error`` says why a load failed.
    """
    loaders = loaders or [(STOCK.name, ingest_stock_lines), (SHIPPING.name, ingest_shipping_lines)]
    reports = []
    for name, load in loaders:
        try:
            reports.append(load(store, lines, cfg))
        except Exception:  # each feed is isolated; the failure is reported, not raised
            reports.append(BatchReport(name, cfg.as_of, status="FAILED", error=traceback.format_exc(limit=3)))
    overall = "SUCCESS" if all(r.status == "SUCCESS" for r in reports) else "PARTIAL_FAILURE"
    rows = [(r.feed, r.process_date, r.rows_read, r.duplicates_removed, r.rows_ingested, r.null_rate_issues,
             r.rejected_files, r.status, overall, r.issues, r.error) for r in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def landed_lines(spark: SparkSession, landing: str, spec: FeedSpec, day: dt.date) -> DataFrame:
    """Lines of a feed's files for one day: those in ``landing/<feed>/<yyyy-MM-dd>/``, else in ``landing/<feed>/``."""
    files, = files_by_day(spark, f"{landing.rstrip('/')}/{spec.name}", day, day)
    if not files.paths:
        raise FileNotFoundError(f"no file for {day} in {landing}/{spec.name}")
    return read_lines(spark, list(files.paths), spec.name).withColumn("landing_date", F.lit(day))


def ingest_folder(spark: SparkSession, store: TableStore, landing: str, cfg: RunConfig) -> DataFrame:
    """:func:`ingest_daily_feeds` for the files of a landing folder; a feed without files fails."""
    loaders = [(spec.name, lambda store, _, cfg, spec=spec, load=load: load(store, landed_lines(spark, landing, spec, cfg.as_of), cfg))
               for spec, load in ((STOCK, ingest_stock_lines), (SHIPPING, ingest_shipping_lines))]
    return ingest_daily_feeds(spark, store, None, cfg, loaders)


def exit_status(report: DataFrame) -> int:
    """0 only when both feeds were loaded."""
    return 0 if report.filter("overall_status <> 'SUCCESS'").isEmpty() else 1


def main(args: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Nightly ingestion of both feeds.")
    parser.add_argument("--landing", required=True, help="folder with one subfolder per feed")
    parser.add_argument("--tables", required=True, help="folder of the stored tables")
    parser.add_argument("--day", required=True, type=dt.date.fromisoformat, help="landing date to load")
    opts = parser.parse_args(args)
    spark = SparkSession.builder.appName("depotline-ingest").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    report = ingest_folder(spark, TableStore(spark, opts.tables), opts.landing, nightly(opts.day))
    report.show(truncate=False)
    return exit_status(report)


if __name__ == "__main__":
    sys.exit(main())
