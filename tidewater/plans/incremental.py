"""Incremental loads of day-partitioned tables that survive stops and late data.

A target table is loaded day by day from a source with an ``ingest_date`` column. The
usual rule loads only source days newer than the target's newest day. Two things break
that rule, and both are handled here:

* A run that stops half-way may have written some later days but not earlier ones, so
  the target's newest day overstates progress. Each run therefore records the days it
  plans and, after its write commits, the days it finished, in a small progress log
  kept inside the target (``_progress``, hidden from readers of the table). A restart
  takes its high-water mark from finished days only and rewrites every planned but
  unfinished day whole.
* Days that land after the mark passed them are never newer. :func:`backfill_missing_days`
  compares the source's days with the target's and rewrites exactly the missing ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.sinks import overwrite_partitions, read_if_exists, stored_days

DAY = "ingest_date"
PROGRESS = "_progress"
Transform = Callable[[DataFrame], DataFrame]


def _progress_path(target: str) -> str:
    return f"{target.rstrip('/')}/{PROGRESS}"


def _source_days(source: DataFrame, through: str | None) -> list[dt.date]:
    days = source.select(DAY).distinct()
    if through:
        days = days.filter(F.col(DAY) <= F.lit(through).cast("date"))
    return sorted(r[0] for r in days.collect() if r[0] is not None)


def progress(spark: SparkSession, target: str) -> tuple[set, set]:
    """(finished days, planned days) recorded for ``target``."""
    log = read_if_exists(spark, _progress_path(target))
    if log is None:
        return set(), set()
    rows = log.groupBy("state").agg(F.collect_set(DAY).alias("days")).collect()
    by_state = {r["state"]: set(r["days"]) for r in rows}
    return by_state.get("done", set()), by_state.get("planned", set())


def record(spark: SparkSession, target: str, days: list, state: str, run_id: str) -> None:
    if not days:
        return
    rows = [(d, state, run_id) for d in days]
    (spark.createDataFrame(rows, f"{DAY} date, state string, run_id string")
     .write.mode("append").parquet(_progress_path(target)))


def high_water_mark(spark: SparkSession, target: str):
    """Newest finished day; for a table without a log, its newest stored day."""
    done, planned = progress(spark, target)
    if done or planned:
        return max(done) if done else None
    stored = stored_days(spark, target)
    return stored[-1] if stored else None


def plan_days(spark: SparkSession, source: DataFrame, target: str,
              through: str | None = None) -> list:
    """Days the next run must write: newer than the mark, plus unfinished planned days."""
    done, planned = progress(spark, target)
    mark = high_water_mark(spark, target)
    unfinished = planned - done
    return sorted({d for d in _source_days(source, through) if mark is None or d > mark} | unfinished)


def write_days(source: DataFrame, transform: Transform, target: str, days: list,
               cluster_by: tuple[str, ...] = ()) -> None:
    """Transform the source rows of ``days`` and overwrite exactly those partitions."""
    if days:
        overwrite_partitions(transform(source.filter(F.col(DAY).isin(*days))), target,
                             cluster_by=cluster_by)


def refresh_incremental(source: DataFrame, transform: Transform, target: str,
                        through: str | None = None, cluster_by: tuple[str, ...] = ()) -> list:
    """Load source days newer than the target's finished days (all on a first run).

    Returns the days written. Days are planned before the write and marked finished
    after it commits, so a stopped run is completed by the next one.
    """
    spark = source.sparkSession
    days = plan_days(spark, source, target, through)
    run_id = uuid.uuid4().hex
    record(spark, target, days, "planned", run_id)
    write_days(source, transform, target, days, cluster_by)
    record(spark, target, days, "done", run_id)
    return days


def begin_refresh(source: DataFrame, target: str, through: str | None = None) -> list:
    """Record the plan of a run without writing; returns the planned days."""
    spark = source.sparkSession
    days = plan_days(spark, source, target, through)
    record(spark, target, days, "planned", uuid.uuid4().hex)
    return days


def backfill_missing_days(source: DataFrame, transform: Transform, target: str) -> list:
    """Write the source days the target lacks (late partitions); return them."""
    spark = source.sparkSession
    have = set(stored_days(spark, target))
    missing = [d for d in _source_days(source, None) if d not in have]
    run_id = uuid.uuid4().hex
    record(spark, target, missing, "planned", run_id)
    write_days(source, transform, target, missing)
    record(spark, target, missing, "done", run_id)
    return missing
