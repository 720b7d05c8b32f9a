"""depotline: warehouse stock and delivery analytics on Apache Spark.

The package turns daily stock snapshots and carrier shipping scans into
clean, deduplicated bronze, silver and gold tables, and answers the
operational questions asked of them: which SKUs need reordering, how well
each carrier keeps next-day-delivery promises, and whether the feeds are
complete and fresh.  Every operator is a plain function from DataFrames
(and a run configuration) to a DataFrame, so Catalyst sees one declarative
plan per job.
"""

__version__ = "0.1.0"
