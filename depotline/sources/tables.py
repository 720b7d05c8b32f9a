"""Stored tables on plain Parquet: create, read, upsert, replace partitions, compact.

Tables are folders of Parquet partitioned by one date column.  Every
change is staged first -- the new content of the touched partitions is
written to a staging folder -- and then swapped in with Spark's dynamic
partition overwrite, so a job never reads and overwrites the same files in
one plan, and an executor lost mid-write leaves the table as it was.  A
partition whose last rows moved away is overwritten with an empty file.
A swap deletes old files before the new ones are in place, so its plan is
noted beside the staged rows: if the job is stopped there, the next job that
writes the table completes the swap first, and no row is lost.
Only touched partitions are rewritten: a daily upsert costs the size of
the partitions it changes, not the size of the table.

One writer per table is assumed, and readers may see a swap in progress.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class UpsertResult:
    inserted: int
    updated: int
    ignored: int
    partitions_rewritten: int
    touched: list = field(default_factory=list)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys])


class TableStore:
    """Tables under one root folder (a shared, cluster-visible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._columns: dict[str, set[str]] = {}

    # -- file system -------------------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def _remove_own(self, path: str) -> None:
        """Remove a staging folder this store created in the current run."""
        p, fs = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def _list_dirs(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _file_names(self, path: str) -> set[str]:
        p, fs = self._fs_path(path)
        return {s.getPath().getName() for s in fs.listStatus(p) if s.isFile()} if fs.exists(p) else set()

    def _get(self, path: str) -> str:
        """Content of a small file written by :meth:`_put`."""
        p, fs = self._fs_path(path)
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def partition_sizes(self, name: str) -> dict[str, tuple[int, int]]:
        """Per partition folder: (data files, bytes)."""
        out = {}
        base = self.path(name)
        for d in self._list_dirs(base):
            if "=" not in d:
                continue
            p, fs = self._fs_path(f"{base}/{d}")
            files = [s for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
            out[d] = (len(files), sum(s.getLen() for s in files))
        return out

    # -- tables ------------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(name)
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def has_columns(self, name: str, columns: Sequence[str]) -> bool:
        """Whether a stored table has exactly these columns; looked up once per store."""
        if name not in self._columns:
            self._columns[name] = set(self.read(name).columns)
        return self._columns[name] == set(columns)

    def holds(self, name: str, partition_by: str, value) -> bool:
        """Whether a partition exists, be it empty."""
        return self._exists(f"{self.path(name)}/{_partition_folder(partition_by, value)}")

    def holds_rows(self, name: str) -> bool:
        """Whether a table has partitions; one that only empty batches were added to has none, nor a schema."""
        return any("=" in d for d in self._list_dirs(self.path(name)))

    def read_partitions(self, name: str, schema: T.StructType, partition_by: str, values: Sequence) -> DataFrame:
        """Rows of some partitions; only their folders are listed, however many the table has."""
        folders = [f"{self.path(name)}/{_partition_folder(partition_by, v)}" for v in values if self.holds(name, partition_by, v)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders).select(*schema.fieldNames())

    def read_whole_partitions(self, name: str, schema: T.StructType, partition_by: str, values: Sequence) -> DataFrame:
        """Rows of some partitions, each in a few tasks of its own, so that they can be written back without a shuffle."""
        return self._whole_folders(self.path(name), schema, [_partition_folder(partition_by, v) for v in values if self.holds(name, partition_by, v)])

    def _whole_folders(self, base: str, schema: T.StructType, folders: Sequence[str], target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        parts = []
        for folder in folders:
            p, fs = self._fs_path(f"{base}/{folder}")
            # Spark joins the single tasks of a union into one, so each partition may have two.
            tasks = max(2, math.ceil(fs.getContentSummary(p).getLength() / target_bytes))
            rows = self.spark.read.schema(schema).option("basePath", base).parquet(f"{base}/{folder}")
            parts.append(rows.select(*schema.fieldNames()).coalesce(tasks))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    @contextmanager
    def kept(self, rows: DataFrame, name: str, partition_by: str | None = None) -> Iterator[DataFrame]:
        """Rows that several steps use, computed once and written to a folder that is removed afterwards.

        Unlike cached rows, they survive the loss of an executor and come in few tasks.  With
        ``partition_by``, a step that filters on this column reads only the rows it asks for.
        """
        path = self._staging(name)
        try:
            (_balanced(rows, partition_by).write.partitionBy(partition_by) if partition_by else rows.write).parquet(path)
            yield self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        finally:
            self._remove_own(path)

    # -- swaps -------------------------------------------------------------------------------
    def _staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def _put(self, path: str, text: str) -> None:
        """Write a small file that is seen whole or not at all."""
        part, fs = self._fs_path(f"{path}.part")
        out = fs.create(part, True)
        out.write(bytearray(text, "utf-8"))
        out.close()
        fs.rename(part, self._fs_path(path)[0])

    def _swap(self, name: str, staging: str, schema: T.StructType, partition_by: str | None, emptied: Sequence[str] = (),
              whole: bool = False, shape: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Bring completely staged rows into a table; from here on a stopped job can be completed by the next."""
        plan = {"schema": schema.jsonValue(), "partition_by": partition_by, "emptied": list(emptied), "whole": whole}
        self._put(f"{staging}.json", json.dumps(plan))
        self._publish(name, staging, schema, partition_by, emptied, whole, shape)
        self._remove_own(f"{staging}.json")
        self._remove_own(staging)

    def _publish(self, name: str, staging: str, schema: T.StructType, partition_by: str | None, emptied: Sequence[str],
                 whole: bool, shape: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Overwrite the table, or the partitions that are staged or ``emptied``; repeating it changes nothing."""
        if whole or self._list_dirs(staging):
            source = self.spark.read.schema(schema).option("basePath", staging).parquet(staging)
            out = (shape(source) if shape else _balanced(source, partition_by)).write.mode("overwrite")
            out = out.option("partitionOverwriteMode", "static" if whole else "dynamic")
            (out.partitionBy(partition_by) if partition_by else out).parquet(self.path(name))
        self._empty_partitions(name, schema, partition_by, emptied)

    def _empty_partitions(self, name: str, schema: T.StructType, partition_by: str | None, folders: Sequence[str]) -> None:
        data_schema = T.StructType([f for f in schema.fields if f.name != partition_by])
        for folder in folders:
            self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def complete_swap(self, name: str) -> bool:
        """Complete a swap that an earlier job was stopped in; return whether there was one.

        Every change of a table starts with this.  The earlier job's staged
        rows are marked as used and left in place.
        """
        folder, fs = self._fs_path(f"{self.root}/_staging")
        files = {s.getPath().getName() for s in fs.listStatus(folder) if s.isFile()} if fs.exists(folder) else set()
        pending = [f[:-5] for f in files if re.fullmatch(re.escape(name) + r"-[0-9a-f]{12}\.json", f) and f"{f[:-5]}.done" not in files]
        for swap in pending:
            staging = f"{self.root}/_staging/{swap}"
            plan = json.loads(self.spark.read.text(f"{staging}.json").first()[0])
            self._publish(name, staging, T.StructType.fromJson(plan["schema"]), plan["partition_by"], plan["emptied"], plan["whole"])
            self._put(f"{staging}.done", "")
        return bool(pending)

    def write(self, df: DataFrame, name: str, partition_by: str | None = None,
              reads_target: bool = False, shape: Callable[[DataFrame], DataFrame] | None = None,
              sort_by: Sequence[str] = ()) -> DataFrame:
        """Create or replace a whole table and return it read back.

        Set ``reads_target`` when ``df`` is computed from the table itself:
        its rows are then staged first, because one plan cannot read and
        overwrite the same files.  ``shape`` deals rows to tasks, one file per
        task and partition, in place of the usual balancing; staged rows are
        dealt again when they are read back, as readers split and join files.
        """
        self.complete_swap(name)
        self._columns.pop(name, None)
        # Balanced rows that were staged are copied as they lie: no partition gets more files than it was staged in.
        again = shape or (lambda rows: _sorted(rows, partition_by, sort_by))
        shape = shape or (lambda rows: _sorted(_balanced(rows, partition_by), partition_by, sort_by))
        staged = reads_target and self.exists(name)
        target = self._staging(name) if staged else self.path(name)
        out = shape(df).write.mode("overwrite")
        (out.partitionBy(partition_by) if partition_by else out).parquet(target)
        if staged:
            self._swap(name, target, df.schema, partition_by, whole=True, shape=again)
        return self.read(name, df.schema).select(*df.columns)

    def _swap_partitions(self, name: str, new_rows: DataFrame, partition_by: str,
                         touched: list, reads_target: bool = True, sort_by: Sequence[str] = (), balance: bool = True) -> None:
        """Make the touched partitions hold exactly ``new_rows``.

        Rows computed from the table itself are staged first; others are
        written straight into the table with dynamic partition overwrite.
        """
        path = self.path(name)
        dealt = _balanced(new_rows, partition_by) if balance else new_rows
        rows = _sorted(dealt, partition_by, sort_by).write.mode("overwrite").partitionBy(partition_by)
        folders = [_partition_folder(partition_by, value) for value in touched]
        if reads_target:
            staging = self._staging(name)
            rows.parquet(staging)
            present = set(self._list_dirs(staging))
            self._swap(name, staging, new_rows.schema, partition_by, [f for f in folders if f not in present and self._exists(f"{path}/{f}")],
                       shape=lambda staged: _sorted(staged, partition_by, sort_by))
        else:
            before = {f: self._file_names(f"{path}/{f}") for f in folders}
            rows.option("partitionOverwriteMode", "dynamic").parquet(path)
            # A partition that kept its files got no new rows.
            self._empty_partitions(name, new_rows.schema, partition_by,
                                   [f for f, names in before.items() if names and names == self._file_names(f"{path}/{f}")])

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str, values: list,
                           reads_target: bool = False, sort_by: Sequence[str] = (), balance: bool = True) -> None:
        """Replace the listed partitions whole with ``rows`` (rows outside them are ignored).

        Partitions listed but absent from ``rows`` become empty, so rows that
        no longer qualify disappear.  Set ``reads_target`` when ``rows`` is
        computed from this table and a stopped job could not build them again.  With ``sort_by`` each file is in that order, so
        that readers skip what a filter on these columns rules out.  Unset
        ``balance`` when the rows of each date come in few tasks already, as they
        do from stored partitions of the same dates: they need no shuffle.
        """
        self.complete_swap(name)
        part = F.col(partition_by)
        keep = in_values(part, values)
        rows = rows.filter(keep)
        if not self.exists(name):
            self.write(rows, name, partition_by, sort_by=sort_by, shape=None if balance else lambda dealt: _sorted(dealt, partition_by, sort_by))
            return
        self._swap_partitions(name, rows, partition_by, values, reads_target, sort_by, balance)

    def upsert(self, name: str, incoming: DataFrame, keys: Sequence[str], partition_by: str,
               version: Sequence[str] = (), sync_schema: bool = True) -> UpsertResult:
        """Merge ``incoming`` (one row per key) into table ``name``.

        Keys match NULL-safely.  A stored row is replaced by the incoming row
        with its key when ``version`` is empty or the incoming version is not
        older (struct comparison, NULL lowest); unmatched incoming rows are
        inserted; nothing is deleted.  Only partitions that lose or gain rows
        are rewritten.  When the stored table's columns differ from the
        incoming ones it is first aligned to them (``sync_schema``).
        """
        self.complete_swap(name)
        if not self.exists(name):
            table = self.write(incoming, name, partition_by)
            stats = table.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.struct(F.col(partition_by).alias("v")))
                              .alias("parts")).first()
            touched = [r["v"] for r in stats["parts"]]
            return UpsertResult(stats["n"], 0, 0, len(touched), touched)
        if sync_schema and set(self.read(name).columns) != set(incoming.columns):
            self.sync_schema(name, incoming.schema, partition_by)
        target = self.read(name)
        incoming = incoming.select(*target.columns)
        candidates = target.filter(within_dates(incoming, keys))
        stored = candidates.select(*[F.col(k).alias(f"_t_{k}") for k in keys],
                               F.col(partition_by).alias("_t_part"),
                               F.struct(*[F.col(v) for v in version]).alias("_t_version") if version
                               else F.lit(None).alias("_t_version"),
                               F.lit(True).alias("_t_hit"))
        joined = incoming.join(stored, null_safe_match(incoming, stored, keys, "_t_"), "left")
        hit = F.coalesce(F.col("_t_hit"), F.lit(False))
        if version:
            wins = ~hit | (F.struct(*[F.col(v) for v in version]) >= F.col("_t_version"))
        else:
            wins = F.lit(True)
        # The stored table is searched once; counts and winners come from the written matches.
        matches = self._staging(f"{name}-matches")
        joined.select(*target.columns, "_t_part", wins.alias("_wins"), hit.alias("_hit")).write.parquet(matches)
        joined = self.spark.read.schema(incoming.withColumns({
            "_t_part": F.col(partition_by), "_wins": F.lit(True), "_hit": F.lit(True)}).schema).parquet(matches)
        w, h = F.col("_wins"), F.col("_hit")
        summary = joined.agg(
            F.count_if(w & ~h).alias("inserted"),
            F.count_if(w & h).alias("updated"),
            F.count_if(~w).alias("ignored"),
            F.collect_set(F.when(w & h, F.struct(F.col("_t_part").alias("v")))).alias("old"),
            F.collect_set(F.when(w, F.struct(F.col(partition_by).alias("v")))).alias("new"),
        ).first()
        touched = sorted({r["v"] for r in summary["old"]} | {r["v"] for r in summary["new"]},
                         key=lambda v: (v is not None, v))
        if touched:
            winners = joined.filter(w).select(*target.columns)
            winner_keys = winners.select(*[F.col(k).alias(f"_w_{k}") for k in keys])
            pruned = target.filter(in_values(F.col(partition_by), touched))
            kept = pruned.join(winner_keys, null_safe_match(pruned, winner_keys, keys, "_w_"), "left_anti")
            self._swap_partitions(name, kept.unionByName(winners), partition_by, touched)
        self._remove_own(matches)
        return UpsertResult(summary["inserted"], summary["updated"], summary["ignored"], len(touched), touched)

    def compact(self, name: str, partition_by: str, target_bytes: int = TARGET_FILE_BYTES,
                current: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Rewrite every partition into ``ceil(bytes / target_bytes)`` files without changing rows.

        For a table that keeps replaced rows too, ``current`` leaves only those in force.
        """
        self.complete_swap(name)
        sizes = self.partition_sizes(name)
        plan = [(_partition_value(d), max(1, math.ceil(b / target_bytes))) for d, (_, b) in sizes.items()]
        table = self.read(name)
        part_type = table.schema[partition_by].dataType
        files = self.spark.createDataFrame(plan, T.StructType([
            T.StructField("_p", T.StringType()), T.StructField("_files", T.IntegerType())]))
        files = F.broadcast(files.withColumn("_p", F.col("_p").cast(part_type)))
        salt = F.pmod(F.xxhash64(*table.columns), F.coalesce(F.col("_files"), F.lit(1)))

        def into_files(rows: DataFrame) -> DataFrame:
            return (rows.join(files, rows[partition_by].eqNullSafe(files["_p"]), "left").withColumn("_salt", salt).repartition(partition_by, "_salt")
                    .select(*table.columns))

        self._columns.pop(name, None)
        rows, staging = current(table).select(*table.columns), self._staging(name)
        into_files(rows).write.partitionBy(partition_by).parquet(staging)
        # Each staged partition is copied in as many tasks as it may have files: readers split and join files otherwise.
        self._swap(name, staging, rows.schema, partition_by, whole=True, shape=lambda _: self._whole_folders(
            staging, rows.schema, self._list_dirs(staging), target_bytes))
        return self.read(name, rows.schema).select(*rows.columns)

    def sync_schema(self, name: str, schema: T.StructType, partition_by: str) -> DataFrame:
        """Align a stored table with ``schema``: new columns NULL on old rows, removed columns dropped."""
        self.complete_swap(name)
        table = self.read(name)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in table.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return self.write(table.select(*cols), name, partition_by, reads_target=True)

    # -- progress ----------------------------------------------------------------------------
    def mark_done(self, job: str, value: dt.date) -> None:
        """Leave a completion marker for ``job``; markers are never rewritten."""
        self._put(f"{self.root}/_progress/{job}/{value.isoformat()}", "")

    def last_done(self, job: str) -> dt.date | None:
        days = [n for n in self._file_names(f"{self.root}/_progress/{job}") if re.fullmatch(r"\d{4}-\d\d-\d\d", n)]
        return dt.date.fromisoformat(max(days)) if days else None

    def note(self, name: str, dates: set[dt.date]) -> set[dt.date]:
        """Remember dates that still need work; return all that are :meth:`noted`."""
        # One writer per table is assumed, so its clock orders the notes; they are never rewritten.
        self._put(f"{self.root}/_progress/{name}/{time.time_ns():020}.open", json.dumps([d.isoformat() for d in sorted(dates)]))
        return self.noted(name)

    def noted(self, name: str) -> set[dt.date]:
        """Dates that were noted since the last :meth:`settle`."""
        folder = f"{self.root}/_progress/{name}"
        notes = self._file_names(folder)
        settled = max((n for n in notes if n.endswith(".settled")), default="")
        return {dt.date.fromisoformat(d) for n in notes if n.endswith(".open") and n > settled for d in json.loads(self._get(f"{folder}/{n}"))}

    def settle(self, name: str) -> None:
        """Mark the work on all noted dates as done."""
        self._put(f"{self.root}/_progress/{name}/{time.time_ns():020}.settled", "")


def within_dates(incoming: DataFrame, keys: Sequence[str]) -> Column:
    """A filter that every stored row with a key of ``incoming`` passes, from the range of each date in the key.

    It reaches the scan of the stored table, which then skips files and row groups of other dates.
    """
    dates = [k for k in keys if isinstance(incoming.schema[k].dataType, T.DateType)]
    if not dates:
        return F.lit(True)
    ranges = incoming.agg(*[F.struct(F.min(d).alias("first"), F.max(d).alias("last"), (F.count_if(F.col(d).isNull()) > 0).alias("nulls"))
                            .alias(d) for d in dates]).first()
    conditions = []
    for d in dates:
        known = F.col(d).between(F.lit(ranges[d]["first"]), F.lit(ranges[d]["last"]))
        conditions.append(known | F.col(d).isNull() if ranges[d]["nulls"] else known)
    return reduce(lambda a, b: a & b, conditions)


def _balanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Group rows of one partition value into few tasks before a write.

    ``rebalance`` lets adaptive execution split a large partition value into
    advisory-sized tasks and merge small ones, so each written partition
    gets a few well-sized files rather than one file per upstream task.
    """
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def _sorted(df: DataFrame, partition_by: str, sort_by: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(partition_by, *sort_by) if sort_by else df


def _partition_folder(partition_by: str, value) -> str:
    return f"{partition_by}={NULL_PARTITION if value is None else _partition_text(value)}"


def _partition_text(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def _partition_value(folder: str) -> str | None:
    value = folder.split("=", 1)[1]
    return None if value == NULL_PARTITION else value


def in_values(col: Column, values: list) -> Column:
    non_null = [v for v in values if v is not None]
    cond = col.isin(non_null) if non_null else F.lit(False)
    return cond | col.isNull() if any(v is None for v in values) else cond
