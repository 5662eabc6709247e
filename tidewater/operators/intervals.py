"""Daily coverage counts of half-open validity intervals ``[start, end)``.

Counting, for every calendar day, the intervals that cover it is a range join of days
against intervals. Instead, each non-empty interval emits +1 on its start day and -1
on its end day; the deltas are summed per day (a small aggregate whatever the number
of intervals) and a running total over the calendar gives the coverage. The calendar
has one row per day, so its window is tiny and no interval is ever compared with a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: Column, end: Column, name: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end``, both included; empty when start > end or NULL.

    ``start`` and ``end`` are scalar DATE expressions (literals or scalar subqueries).
    """
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return (spark.range(1).select(F.explode(days).alias(name)))


def spine_between(bounds: DataFrame, name: str = "date") -> DataFrame:
    """Calendar from a one-row frame with ``lo`` and ``hi`` DATE columns."""
    days = F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
    return bounds.select(F.explode(days).alias(name))


def coverage_deltas(intervals: DataFrame, start: str = "start_date",
                    end: str = "end_date") -> DataFrame:
    """Per day: ``delta`` (+starts - ends of non-empty intervals), ``starts``, ``ends``.

    Intervals with a NULL start, or an end on or before the start, cover no day and
    are skipped. ``starts`` and ``ends`` count non-empty intervals starting or ending
    that day.
    """
    live = intervals.filter(F.col(start).isNotNull()
                            & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    events = live.select(F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("delta"),
                 F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(end).alias("day"), F.lit(-1).alias("delta"),
                 F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("e")).select("e.*").filter(F.col("day").isNotNull())
    return events.groupBy("day").agg(F.sum("delta").alias("delta"),
                                     F.sum("starts").alias("starts"),
                                     F.sum("ends").alias("ends"))


def daily_coverage(calendar: DataFrame, deltas: DataFrame, day: str = "date") -> DataFrame:
    """Join a calendar to the per-day deltas and add ``covering`` and ``starting``.

    ``covering`` is the running total of deltas up to and including the day; deltas
    dated before the calendar's first day enter as a scalar carry.
    """
    first_day = calendar.agg(F.min(day)).scalar()
    carry = (deltas.filter(F.col("day") < first_day)
             .agg(F.coalesce(F.sum("delta"), F.lit(0))).scalar())
    inside = calendar.join(deltas.withColumnRenamed("day", day), day, "left")
    running = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (inside
            .withColumn("covering", carry + F.sum(F.coalesce("delta", F.lit(0))).over(running))
            .withColumn("starting", F.coalesce("starts", F.lit(0)))
            .drop("delta", "starts"))


def changes_per_day(rows: DataFrame, periods: dict[str, tuple[Column, Column, Column]], *keys: str) -> DataFrame:
    """``keys``, ``day`` and, for each name in ``periods``, the change of its total on that day.

    A period is (first day, day after the last one or NULL, amount). The amount, NULL for none,
    counts on every day in between; periods without a first day, or of no days, count nowhere.
    A running sum over a calendar gives the totals, so no row is ever compared with a day.
    """
    names = list(periods)

    def step(name: str, day: Column, change: Column) -> Column:
        return F.struct(day.alias("day"), *[(change if n == name else F.lit(None)).alias(n) for n in names])

    steps = []
    for name, (first, until, amount) in periods.items():
        counts = amount.isNotNull() & first.isNotNull() & (until.isNull() | (first < until))
        steps += [step(name, F.when(counts, first), amount), step(name, F.when(counts, until), -amount)]
    return (rows.select(*keys, F.inline(F.array(*steps))).filter("day IS NOT NULL")
            .groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in names]))
