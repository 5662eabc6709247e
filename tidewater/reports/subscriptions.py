"""Subscription analytics: cohorts, churn, survival, lifecycle events and demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start, utc_date_from_text
from tidewater.functions.documents import repair_document
from tidewater.models.dimensions import subscription_status
from tidewater.operators.intervals import coverage_deltas, daily_coverage, spine_between
from tidewater.operators.versions import distinct_versions, latest_version


def _is_true(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit(True), F.lit(False))


def _is_false(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit(False), F.lit(False))


def is_active_status() -> Column:
    """Status 'active' of the subscription dimension: isActive true, isSkip not true."""
    return _is_true("isActive") & ~_is_true("isSkip")


def _started(dim: DataFrame, as_of: str) -> DataFrame:
    return dim.filter(F.col("start_date").isNotNull()
                      & (F.col("start_date") <= F.lit(as_of).cast("date")))


def subscription_cohort_retention(dim: DataFrame, as_of: str) -> DataFrame:
    """Share of each start-month cohort still covered at each later month's end.

    A cohort member stops being retained from the month its interval ends (an interval
    ending on or before its start never counts). So retention is the cohort size minus
    a running sum of ends per month offset: a few rows per cohort and month, never a
    comparison of subscriptions with checkpoints.
    """
    as_of_date = F.lit(as_of).cast("date")
    subs = _started(dim, as_of).withColumn("cohort_month", month_start("start_date"))
    sizes = subs.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    ended = (subs.filter(F.col("end_date") <= as_of_date)
             .withColumn("month_offset", F.greatest(F.lit(0), F.months_between(
                 month_start("end_date"), F.col("cohort_month")).cast("int")))
             .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("_ended")))
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(
        F.lit(0), F.months_between(month_start(as_of_date), F.col("cohort_month")).cast("int"))))
    w = (Window.partitionBy("cohort_month").orderBy("month_offset")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(ended, ["cohort_month", "month_offset"], "left")
            .withColumn("retained", (F.col("cohort_size")
                                     - F.sum(F.coalesce("_ended", F.lit(0))).over(w)).cast("bigint"))
            .select("cohort_month", F.col("month_offset").cast("int"), "cohort_size", "retained",
                    (F.col("retained") / F.col("cohort_size")).alias("retention_rate")))


def monthly_churn_rate(dim: DataFrame, as_of: str) -> DataFrame:
    """Cancellations in each month over subscriptions covering its first day."""
    as_of_date = F.lit(as_of).cast("date")
    bounds = dim.agg(month_start(F.min("start_date")).alias("lo")).withColumn("hi", as_of_date)
    coverage = daily_coverage(spine_between(bounds, "date"), coverage_deltas(dim), "date")
    starts = coverage.filter(F.dayofmonth("date") == 1).select(
        F.col("date").alias("month"), F.col("covering").cast("bigint").alias("active_at_start"))
    cancels = (dim.filter(F.col("start_date").isNotNull() & (F.col("end_date") > F.col("start_date")))
               .groupBy(month_start("end_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("_c")))
    return (starts.join(cancels, "month", "left")
            .select("month", "active_at_start",
                    F.coalesce("_c", F.lit(0)).cast("bigint").alias("cancellations"))
            .withColumn("churn_rate", F.when(F.col("active_at_start") > 0,
                                             F.col("cancellations") / F.col("active_at_start"))))


def subscription_survival_curve(dim: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier survival of subscription lifetimes in days, running ones censored.

    Lifetimes are counted per duration (a calendar-sized table) before the window that
    accumulates those at risk and multiplies the survival factors.
    """
    as_of_date = F.lit(as_of).cast("date")
    live = _started(dim, as_of).filter(F.col("end_date").isNull()
                                       | (F.col("end_date") > F.col("start_date")))
    lifetimes = live.select(
        F.datediff(F.coalesce("end_date", as_of_date), "start_date").alias("day"),
        F.col("end_date").isNotNull().alias("event"))
    per_day = lifetimes.groupBy("day").agg(F.count(F.lit(1)).alias("_n"),
                                           F.count_if("event").alias("events"))
    at_risk = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (per_day.withColumn("at_risk", F.sum("_n").over(at_risk))
             .filter(F.col("events") > 0)
             .withColumn("survival", F.product(1.0 - F.col("events") / F.col("at_risk")).over(so_far)))
    return curve.select(F.col("day").cast("int"), F.col("at_risk").cast("bigint"),
                        F.col("events").cast("bigint"), "survival")


def subscription_events_monthly(subscriptions: DataFrame) -> DataFrame:
    """Monthly starts, skips, resumptions and cancellations across export versions."""
    versions = distinct_versions(subscriptions).select("_id", "ingest_date", "isActive", "isSkip")
    w = Window.partitionBy("_id").orderBy("ingest_date")
    prev_active, prev_skip = F.lag("isActive").over(w), F.lag("isSkip").over(w)
    first = F.row_number().over(w) == 1
    event = (F.when(first, F.lit("started"))
             .when(_is_false("isActive") & ~_is_false(prev_active), F.lit("cancelled"))
             .when(~_is_false("isActive") & _is_true("isSkip") & ~_is_true(prev_skip), F.lit("skipped"))
             .when(~_is_false("isActive") & ~_is_true("isSkip") & _is_true(prev_skip), F.lit("resumed")))
    events = versions.select(month_start("ingest_date").alias("month"), event.alias("event"))
    return (events.filter(F.col("event").isNotNull()).groupBy("month", "event")
            .agg(F.count(F.lit(1)).alias("events")))


def subscription_status_history(subscriptions: DataFrame) -> DataFrame:
    """Periods of equal status per subscription, each valid until the next one begins.

    Consecutive versions of one status form a period; its customer is that of its last version.
    """
    by_load = Window.partitionBy("_id").orderBy("ingest_date")
    versions = distinct_versions(subscriptions.select("_id", "_user", "isActive", "isSkip", "ingest_date")).select(
        "_id", "_user", "ingest_date", subscription_status().alias("status"))
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(by_load))
    periods = (versions.withColumn("_changed", changed.cast("int"))
               .withColumn("_period", F.sum("_changed").over(by_load))
               .groupBy("_id", "_period")
               .agg(F.max_by("_user", "ingest_date").alias("customer_id"), F.first("status").alias("status"),
                    F.min("ingest_date").alias("valid_from")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("_id").orderBy("valid_from"))
    return (periods.withColumn("valid_to", valid_to)
            .select(F.col("_id").alias("subscription_id"), "customer_id", "status", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def skip_rate_monthly(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Per month: subscriptions active at its start and the share that skipped during it.

    A version is in force at the month starts after its load up to the next version's load.
    The version before a month's first one so tells the status at the start, without a join.
    """
    last_month = month_start(F.lit(as_of).cast("date"))
    by_load = Window.partitionBy("_id").orderBy("ingest_date")
    loaded = subscriptions.filter(F.col("ingest_date") <= F.lit(as_of).cast("date"))
    versions = distinct_versions(loaded.select("_id", "isActive", "isSkip", "startDate", "ingest_date")).select(
        "_id", "ingest_date", subscription_status().alias("status"), utc_date_from_text("startDate").alias("start_date"),
        month_start("ingest_date").alias("month"))
    before = F.lag(F.struct("status", "start_date")).over(by_load)
    versions = versions.withColumn("_before", before).withColumn("_next", F.lead("ingest_date").over(by_load))

    first = F.greatest(F.add_months("month", 1), F.add_months(month_start(F.date_sub("start_date", 1)), 1))
    last = F.coalesce(month_start("_next"), last_month)
    active = (versions.filter((F.col("status") == "active") & F.col("start_date").isNotNull() & (first <= last))
              .select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("active_at_start")))
    skipped = (versions.groupBy("_id", "month")
               .agg(F.min_by("_before", "ingest_date").alias("_before"), F.max(F.col("status") == "skipped").alias("_skipped"))
               .filter((F.col("_before.status") == "active") & (F.col("_before.start_date") <= F.col("month"))
                       & F.col("_skipped"))
               .groupBy("month").agg(F.count(F.lit(1)).alias("skipped")))
    months = (loaded.agg(month_start(F.min("ingest_date")).alias("lo")).filter("lo IS NOT NULL")
              .select(F.explode(F.sequence("lo", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (months.join(active, "month", "left").join(skipped, "month", "left").fillna(0)
            .select("month", "active_at_start", "skipped",
                    F.try_divide("skipped", "active_at_start").alias("skip_rate")))


PRODUCTS_SCHEMA = "array<struct<_product: string, quantity: string>>"


def subscribed_product_demand(subscriptions: DataFrame) -> DataFrame:
    """Per product: active subscriptions listing it and units committed."""
    current = latest_version(subscriptions, columns=["isActive", "isSkip", "products"]).filter(
        is_active_status())
    items = current.select("_id", F.explode(F.from_json(
        repair_document("products", datetimes=False), PRODUCTS_SCHEMA)).alias("_p"))
    return (items.groupBy(F.col("_p._product").alias("product_id"))
            .agg(F.count_distinct("_id").alias("subscriptions"),
                 F.coalesce(F.sum(F.col("_p.quantity").try_cast("bigint")), F.lit(0))
                 .cast("bigint").alias("total_quantity")))


def upcoming_orders_by_day(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Renewal orders expected per day from active subscriptions' next order dates."""
    current = latest_version(subscriptions, columns=["isActive", "isSkip", "nextOrderDate", "totalQuantity"]
                             ).filter(is_active_status() & F.col("nextOrderDate").isNotNull())
    upcoming = current.select(utc_date_from_text("nextOrderDate").alias("order_date"),
                              "totalQuantity").filter(F.col("order_date") >= F.lit(as_of).cast("date"))
    return (upcoming.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.coalesce(F.sum("totalQuantity"), F.lit(0)).cast("bigint").alias("total_quantity")))
