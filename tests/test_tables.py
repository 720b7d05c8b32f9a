"""Upsert, partition replacement, compaction, schema sync and replay restarts on stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotline import catalog
from depotline.operators.dedup import latest_per_key_by_date
from depotline.plans import raw, replay
from depotline.schemas import SHIPPING, STOCK
from tests.compare import rows_of_spark
from tests.conftest import data_dir

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
SCHEMA = "k string, v long, ts long, d date"


def _rows(store, name):
    return sorted(map(tuple, store.read(name).select("k", "v", "ts", "d").collect()), key=repr)


def test_upsert_is_null_safe_and_idempotent(spark, store):
    batch = spark.createDataFrame([("a", 1, 1, D1), (None, 2, 1, D1)], SCHEMA)
    store.upsert("t", batch, ["k"], "d")
    store.upsert("t", batch, ["k"], "d")
    assert _rows(store, "t") == sorted([("a", 1, 1, D1), (None, 2, 1, D1)], key=repr)


def test_moved_rows_leave_emptied_partitions(spark, store):
    store.upsert("t", spark.createDataFrame([("a", 1, 1, D1), ("b", 1, 1, D1)], SCHEMA), ["k"], "d")
    result = store.upsert("t", spark.createDataFrame([("a", 2, 2, D2), ("b", 2, 2, D3)], SCHEMA), ["k"], "d")
    assert _rows(store, "t") == [("a", 2, 2, D2), ("b", 2, 2, D3)]
    assert sorted(result.touched) == [D1, D2, D3] and result.updated == 2


def test_version_guard_keeps_newer_rows(spark, store):
    store.upsert("t", spark.createDataFrame([("a", 1, 5, D2)], SCHEMA), ["k"], "d", ["ts"])
    result = store.upsert("t", spark.createDataFrame([("a", 9, 3, D3), ("b", 1, None, D3)], SCHEMA),
                          ["k"], "d", ["ts"])
    assert _rows(store, "t") == [("a", 1, 5, D2), ("b", 1, None, D3)]
    assert (result.ignored, result.inserted) == (1, 1)


def test_replace_partitions_removes_retracted_rows(spark, store):
    store.replace_partitions("g", spark.createDataFrame([("a", 1, 1, D1), ("b", 1, 1, D2)], SCHEMA), "d", [D1, D2])
    store.replace_partitions("g", spark.createDataFrame([], SCHEMA), "d", [D1])
    assert _rows(store, "g") == [("b", 1, 1, D2)]


def test_compaction_keeps_rows_and_bounds_files(spark, store):
    for i in range(6):
        store.upsert("c", spark.createDataFrame([(f"k{i}", i, i, D1 if i % 2 else D2)], SCHEMA), ["k"], "d")
    before = _rows(store, "c")
    store.compact("c", "d")
    assert _rows(store, "c") == before
    assert all(files <= 2 for files, _ in store.partition_sizes("c").values())


def test_sync_schema_adds_and_drops_columns(spark, store):
    store.write(spark.createDataFrame([("a", "old", D1)], "k string, legacy string, d date"), "s", "d")
    store.upsert("s", spark.createDataFrame([("b", 2, 2, D2)], SCHEMA), ["k"], "d")
    assert sorted(store.read("s").columns) == ["d", "k", "ts", "v"]
    assert _rows(store, "s") == sorted([("a", None, None, D1), ("b", 2, 2, D2)], key=repr)


def test_replay_resumes_and_matches_one_pass(spark, store):
    feed = catalog.stock_feed(spark, data_dir("sf0.001"))
    replay.replay_history(store, feed, STOCK, max_loads=15)
    assert store.last_done("replay_raw_warehouse_stock") is not None
    resumed = replay.replay_history(store, feed, STOCK)
    expected = catalog.stock_raw(spark, data_dir("sf0.001"))
    assert rows_of_spark(resumed) == rows_of_spark(expected, resumed.columns)


def test_rerunning_an_old_shipping_batch_changes_nothing(spark, store):
    feed = catalog.shipping_feed(spark, data_dir("sf0.001"))
    table = replay.replay_history(store, feed, SHIPPING)
    before = rows_of_spark(table)
    days = replay.landing_dates(feed)
    replay.store_days(store, feed, SHIPPING, days[:3])
    assert rows_of_spark(raw.stored_rows(store, SHIPPING)) == before


def test_loads_stored_in_any_order_agree(spark, store):
    from depotline.sources.tables import TableStore
    from depotline.session import run_folder

    feed = catalog.stock_feed(spark, data_dir("sf0.001"))
    days = replay.landing_dates(feed)[:8]
    part = feed.filter(F.col("landing_date").isin(days))
    daily = replay.replay_history(store, part, STOCK)
    other = TableStore(spark, run_folder(spark, "weekly"))
    for some in (days[5:], days[:2], days[2:5]):
        replay.store_days(other, part, STOCK, some)
    assert rows_of_spark(daily) == rows_of_spark(raw.stored_rows(other, STOCK))


def test_compaction_bounds_files_when_readers_split_them(spark, store):
    rows = spark.range(60000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(dt.date(2026, 10, 1)).alias("day"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        store.write(rows.repartition(12), "split", "day", shape=lambda df: df)
        (_, size), = store.partition_sizes("split").values()
        target = size // 3
        store.compact("split", "day", target_bytes=target)
        (files, _), = store.partition_sizes("split").values()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert files <= -(-size // target) + 1
    assert store.read("split").select("id", "text").exceptAll(rows.select("id", "text")).count() == 0
    assert store.read("split").count() == 60000


def test_partition_sizes_know_columns_with_a_leading_underscore(spark, store):
    store.write(spark.createDataFrame([("a", D1), ("b", D2)], "k string, _day date"), "sized", "_day")
    assert {folder: files for folder, (files, _) in store.partition_sizes("sized").items()} == {f"_day={D1}": 1, f"_day={D2}": 1}


def test_compaction_shuffles_rows_into_files_only_once(spark, store):
    store.write(spark.createDataFrame([("a", 1, 1, D1), ("b", 2, 2, D2)], SCHEMA), "once", "d")
    plans, publish = [], store._publish

    def noted(name, staging, schema, partition_by, emptied, whole, shape):
        plans.append(shape(spark.read.schema(schema).parquet(staging))._jdf.queryExecution().executedPlan().toString())
        publish(name, staging, schema, partition_by, emptied, whole, shape)

    store._publish = noted
    store.compact("once", "d")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert _rows(store, "once") == sorted([("a", 1, 1, D1), ("b", 2, 2, D2)], key=repr)


def _stop_in_next_swap(store):
    """Make the next swap of ``store`` lose the table's old rows and stop there, as a killed job may."""
    def stopped(name, staging, schema, partition_by, *rest):
        store._empty_partitions(name, schema, partition_by, store._list_dirs(store.path(name)))
        raise KeyboardInterrupt("stopped while swapping")

    store._publish = stopped


def test_stopped_upsert_loses_no_rows(spark, store):
    from depotline.sources.tables import TableStore

    store.upsert("t", spark.createDataFrame([("a", 1, 1, D1), ("b", 1, 1, D1), ("c", 1, 1, D2)], SCHEMA), ["k"], "d")
    batch = spark.createDataFrame([("a", 2, 2, D1), ("c", 2, 2, D3)], SCHEMA)
    expected = [("a", 2, 2, D1), ("b", 1, 1, D1), ("c", 2, 2, D3)]
    _stop_in_next_swap(store)
    with pytest.raises(KeyboardInterrupt):
        store.upsert("t", batch, ["k"], "d")
    assert _rows(store, "t") == []
    resumed = TableStore(spark, store.root)
    result = resumed.upsert("t", batch, ["k"], "d", ["ts"])
    assert _rows(resumed, "t") == expected and result.updated == 2
    assert not resumed.complete_swap("t")


@pytest.mark.parametrize("change", ["compact", "sync_schema"])
def test_stopped_rewrite_loses_no_table(spark, store, change):
    from depotline.sources.tables import TableStore

    rows = [("a", 1, 1, D1), ("b", 1, 1, None)]
    store.upsert("t", spark.createDataFrame(rows, SCHEMA), ["k"], "d")

    def apply(tables):
        if change == "compact":
            tables.compact("t", "d")
        else:
            tables.sync_schema("t", spark.createDataFrame([], f"{SCHEMA}, note string").schema, "d")

    _stop_in_next_swap(store)
    with pytest.raises(KeyboardInterrupt):
        apply(store)
    resumed = TableStore(spark, store.root)
    apply(resumed)
    assert _rows(resumed, "t") == sorted(rows, key=repr)


def test_upsert_searches_only_the_dates_of_the_batch(spark, store):
    from depotline.sources.tables import within_dates

    schema = "k string, day date, v long, d date"
    store.upsert("t", spark.createDataFrame([("a", D1, 1, D1), ("a", None, 1, D1), ("a", D3, 1, D1)], schema), ["k", "day"], "d")
    batch = spark.createDataFrame([("a", D1, 2, D2), ("a", None, 2, D2), ("b", D2, 2, D2)], schema)
    plan = store.read("t").filter(within_dates(batch, ["k", "day"]))._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(day,2026-01-02)" in plan
    result = store.upsert("t", batch, ["k", "day"], "d")
    assert (result.updated, result.inserted) == (2, 1)
    got = {(r.k, r.day, r.v) for r in store.read("t").collect()}
    assert got == {("a", D1, 2), ("a", None, 2), ("b", D2, 2), ("a", D3, 1)}
    only_null = spark.createDataFrame([("a", None, 3, D3)], schema)
    assert store.upsert("t", only_null, ["k", "day"], "d").updated == 1


def test_kept_rows_come_in_few_tasks_and_are_removed(spark, store):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(1000).groupBy((F.col("id") % 50).alias("k")).count()
        with store.kept(rows, "counts") as kept:
            assert kept.rdd.getNumPartitions() <= 8
            assert sorted(map(tuple, kept.collect())) == [(k, 20) for k in range(50)]
            folder = kept.inputFiles()[0].rsplit("/", 1)[0]
            assert store._exists(folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert not store._exists(folder)


def _shuffles(rows):
    """Shuffles in the plan of ``rows``, which must not have run yet."""
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_newest_rows_by_date_are_shuffled_once(spark):
    rows = spark.createDataFrame([("a", 1, 1, D1), ("a", 2, 2, D1), (None, 3, 1, D1), (None, 4, 2, D1), ("a", 5, 1, D2)], SCHEMA)
    newest = latest_per_key_by_date(rows, "d", ["k"], ["ts"], ["k", "v", "ts", "d"], 2)
    assert _shuffles(newest) == 1
    assert sorted(map(tuple, newest.collect()), key=repr) == sorted([("a", 2, 2, D1), (None, 4, 2, D1), ("a", 5, 1, D2)], key=repr)


def test_loads_are_stored_with_one_shuffle(spark, store, monkeypatch):
    feed = catalog.stock_feed(spark, data_dir("sf0.001"))
    written = []
    replace = store.replace_partitions

    def noted(name, rows, *args, **kwargs):
        written.append((_shuffles(rows), kwargs["balance"]))
        replace(name, rows, *args, **kwargs)

    monkeypatch.setattr(store, "replace_partitions", noted)
    days = replay.landing_dates(feed)[:2]
    replay.store_days(store, feed, STOCK, days)
    assert written == [(1, False)]


def test_replayed_days_do_not_search_the_whole_history(spark, store, monkeypatch):
    feed, searched = catalog.stock_feed(spark, data_dir("sf0.001")), []
    store_days = replay.store_days

    def noted(tables, rows, spec, days):
        files = rows.where(F.col("landing_date").isin(days)).select(F.input_file_name()).distinct().collect()
        searched.append(all(f"landing_date={days[0]}" in file[0] for file in files))
        store_days(tables, rows, spec, days)

    monkeypatch.setattr(replay, "store_days", noted)
    replay.replay_history(store, feed, STOCK, max_loads=2)
    assert searched == [True, True]


def test_partitions_are_written_back_in_few_files(spark, store):
    rows = spark.range(3000).selectExpr("string(id) k", "id v", "id ts", "date_add(date'2026-01-01', int(id % 3)) d")
    rows.repartition(8).write.partitionBy("d").parquet(store.path("w"))
    whole = store.read_whole_partitions("w", rows.schema, "d", [D1, D2])
    tasks = whole.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("d").alias("dates"), F.count(F.lit(1)).alias("rows")).collect()
    assert 2 <= len(tasks) <= 4 and {t.dates for t in tasks} == {1} and sum(t.rows for t in tasks) == 2000
    store.replace_partitions("w", whole, "d", [D1, D2], balance=False)
    sizes = store.partition_sizes("w")
    assert all(sizes[f"d={day}"][0] <= 2 for day in (D1, D2)) and store.read("w").count() == 3000
