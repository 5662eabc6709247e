"""Writes, incremental loads, resumption, backfill and CSV landing on small made-up data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import incremental
from tidewater.plans.warehouse import SourceLoadError, load_sources
from tidewater.models.ods import spend_cells
from tidewater.sources.sinks import (append_new_days, merge_upsert, overwrite_partitions,
                                     read_current_version, stored_days, write_new_version)

D = dt.date


def days_frame(spark, days, per_day=3):
    rows = [(f"r{d.isoformat()}-{i}", i, d) for d in days for i in range(per_day)]
    return spark.createDataFrame(rows, "_id string, v int, ingest_date date")


def dates(n, start=D(2024, 1, 1)):
    return [start + dt.timedelta(i) for i in range(n)]


def test_overwrite_partitions_touches_only_its_days(spark, tmp_path):
    target = str(tmp_path / "t")
    overwrite_partitions(days_frame(spark, dates(4)), target)
    overwrite_partitions(days_frame(spark, dates(1, D(2024, 1, 2)), per_day=1), target)
    counts = dict(spark.read.parquet(target).groupBy("ingest_date").count().collect())
    assert counts == {D(2024, 1, 1): 3, D(2024, 1, 2): 1, D(2024, 1, 3): 3, D(2024, 1, 4): 3}


def test_append_new_days_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    src = days_frame(spark, dates(6))
    assert append_new_days(src.filter(F.col("ingest_date") <= D(2024, 1, 3)), target) == dates(3)
    assert append_new_days(src, target) == dates(3, D(2024, 1, 4))
    assert append_new_days(src, target) == []
    assert spark.read.parquet(target).exceptAll(src.select(*spark.read.parquet(target).columns)).count() == 0
    assert spark.read.parquet(target).count() == src.count()


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1, D(2024, 1, 1)), ("b", 1, D(2024, 1, 1))],
                                   "k string, v int, ingest_date date")
    batch = spark.createDataFrame([("b", 2, D(2024, 1, 2)), ("b", 3, D(2024, 1, 3)), ("c", 1, D(2024, 1, 3))],
                                  "k string, v int, ingest_date date")
    got = sorted(tuple(r) for r in merge_upsert(target, batch, "k").collect())
    assert got == [("a", 1, D(2024, 1, 1)), ("b", 3, D(2024, 1, 3)), ("c", 1, D(2024, 1, 3))]


def test_versioned_table(spark, tmp_path):
    target = str(tmp_path / "v")
    assert read_current_version(spark, target) is None
    write_new_version(spark.createDataFrame([(1,)], "x int"), target)
    write_new_version(spark.createDataFrame([(2,), (3,)], "x int"), target)
    assert sorted(r[0] for r in read_current_version(spark, target).collect()) == [2, 3]


def double(df):
    return df.withColumn("v", F.col("v") * 2)


def test_stopped_refresh_is_completed_by_the_next(spark, tmp_path):
    src = days_frame(spark, dates(30))
    straight, resumed = str(tmp_path / "straight"), str(tmp_path / "resumed")
    incremental.refresh_incremental(src, double, straight)
    incremental.refresh_incremental(src, double, resumed, through="2024-01-10")
    planned = incremental.begin_refresh(src, resumed)
    # The stop: only a few later days, not in order, reached storage.
    incremental.write_days(src, double, resumed, [planned[-1], planned[3]])
    assert stored_days(spark, resumed)[-1] == D(2024, 1, 30)
    incremental.refresh_incremental(src, double, resumed)
    a, b = spark.read.parquet(straight), spark.read.parquet(resumed)
    assert a.count() == b.count() == 90
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_backfill_writes_only_missing_days(spark, tmp_path):
    src = days_frame(spark, dates(20))
    late = [D(2024, 1, 5), D(2024, 1, 6)]
    target = str(tmp_path / "t")
    incremental.refresh_incremental(src.filter(~F.col("ingest_date").isin(*late)), double, target)
    kept = str(tmp_path / "t" / "ingest_date=2024-01-04")
    before = {f: os.path.getmtime(os.path.join(kept, f)) for f in os.listdir(kept)}
    # Late days are never newer than the mark, so the incremental rule skips them.
    assert incremental.refresh_incremental(src, double, target) == []
    assert incremental.backfill_missing_days(src, double, target) == late
    assert spark.read.parquet(target).count() == 60
    assert {f: os.path.getmtime(os.path.join(kept, f)) for f in os.listdir(kept)} == before


def write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_missing_source_stops_the_refresh(spark, small_dir, tmp_path):
    stage = str(tmp_path / "stage")
    for name in ("countries", "states"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{stage}/{name}.parquet")
    with pytest.raises(SourceLoadError):
        load_sources(spark, stage)


def test_empty_existing_target_is_a_first_run(spark, tmp_path):
    target = tmp_path / "t"
    target.mkdir()
    src = days_frame(spark, dates(5))
    assert incremental.refresh_incremental(src, double, str(target)) == dates(5)
    assert spark.read.parquet(str(target)).count() == 15


def test_clustered_write_keeps_rows_and_sorts_files(spark, tmp_path):
    from tidewater.sources.sinks import clustered_write
    rows = [(f"c{i:03d}", i % 7, D(2024, 1, 1 + i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, v int, ingest_date date").repartition(5)
    target = str(tmp_path / "c")
    clustered_write(df, target, ["customer_id"], partition_col="ingest_date")
    back = spark.read.parquet(target)
    assert back.count() == 200 and back.exceptAll(df.select(*back.columns)).count() == 0
    per_file = (back.withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"),
                     F.first("ingest_date").alias("d")).collect())
    by_day = {}
    for r in per_file:
        by_day.setdefault(r["d"], []).append((r["lo"], r["hi"]))
    for ranges in by_day.values():
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))  # files hold disjoint key ranges


def test_clustered_write_computes_costly_rows_once(spark, tmp_path):
    from tidewater.sources.sinks import clustered_write
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def costly(v):
        computed.add(1)
        return v % 7

    rows = spark.range(300).select(costly("id").alias("k"), "id")
    clustered_write(rows, str(tmp_path / "c"), ["k", "id"], compute_once=True)
    assert computed.value == 300
    assert spark.read.parquet(str(tmp_path / "c")).count() == 300
    assert not rows.storageLevel.useDisk
