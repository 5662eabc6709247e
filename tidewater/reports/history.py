"""Reports of the past as it was known then, from every version of the subscriptions.

A version of a record holds from its load until the next one. Each report turns these periods
into changes per day or month and adds them up over a calendar, so its cost grows with the
number of versions and never with versions times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start, utc_date_from_text
from tidewater.functions.documents import repair_document
from tidewater.functions.money import CENTS
from tidewater.models.dimensions import subscription_status
from tidewater.models.marts import DEFAULT_PRICE
from tidewater.models.ods import spend_cells
from tidewater.operators.intervals import changes_per_day, spine_between
from tidewater.operators.versions import versions_in_force
from tidewater.reports.subscriptions import PRODUCTS_SCHEMA, is_active_status

#: Days before the reporting date whose spend and sign-ups make the acquisition cost.
TRAILING_DAYS = 30

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def kpi_history_daily(subscriptions: DataFrame, sheet: DataFrame, as_of: str, price: int = DEFAULT_PRICE) -> DataFrame:
    """The KPI row that each day's refresh would have reported, from the first load to ``as_of``.

    Two times matter: the day a subscription starts or money is spent, and the day that becomes
    known. A version with start day s adds to the sign-ups of the days from its load, from s and
    from the first load that reports spend for s, until 30 days after s or the next version. A
    spend figure counts likewise, until a later sheet restates it. Cancellations are those
    loaded that day.
    """
    loaded = subscriptions.filter(F.col("ingest_date") <= _day(as_of))
    cells = spend_cells(sheet).filter(F.col("load_date") <= _day(as_of))
    by_load = Window.partitionBy("channel", "spend_date").orderBy("load_date")
    amounts = (cells.groupBy("channel", "spend_date", "load_date").agg(F.max("spend_amount").alias("amount"))
               .withColumn("restated", F.lead("load_date").over(by_load)))
    forgotten = F.date_add("spend_date", TRAILING_DAYS + 1)
    spend = changes_per_day(amounts, {"spend": (
        F.col("load_date"), F.least("restated", forgotten), F.col("amount").cast(CENTS))})

    versions = versions_in_force(loaded, ["isActive", "isSkip", "startDate"]).select(
        "ingest_date", "valid_to", subscription_status().alias("status"), utc_date_from_text("startDate").alias("start"))
    reported = cells.groupBy(F.col("spend_date").alias("start")).agg(F.min("load_date").alias("reported"))
    # Alike versions are counted first, so the join and the changes see a few rows per day.
    alike = (versions.groupBy("ingest_date", "valid_to", "status", "start").agg(F.count(F.lit(1)).alias("n"))
             .join(reported, "start", "left"))
    n, load, until, start = F.col("n"), F.col("ingest_date"), F.col("valid_to"), F.col("start")
    inactive = F.col("status") == "inactive"
    since = F.when(start.isNotNull(), F.greatest(load, start))
    counts = changes_per_day(alike, {
        "active": (load, until, F.when(F.col("status") == "active", n)),
        "started": (since, until, n),
        "covering": (since, until, F.when(~inactive, n)),
        "cancelled": (load, F.date_add(load, 1), F.when(inactive & (start < load), n)),
        "signed": (F.when(F.col("reported").isNotNull(), F.greatest(since, "reported")),
                   F.least(until, F.date_add(start, TRAILING_DAYS + 1)), F.when(~inactive | (start < load), n)),
    })
    calendar = spine_between(loaded.agg(F.min("ingest_date").alias("lo")).withColumn("hi", _day(as_of)), "day")
    known = Window.orderBy("day").rowsBetween(*_SO_FAR)
    names = ["active", "started", "covering", "cancelled", "signed", "spend"]
    daily = (calendar.join(counts, "day", "left").join(spend, "day", "left")
             .select("day", *[F.coalesce(F.sum(name).over(known), F.lit(0)).alias(name) for name in names]))
    cost = F.when(F.col("signed") > 0, F.col("spend").cast("double") / F.col("signed"))
    return daily.filter("started > 0").select(
        F.col("day").alias("reporting_date"), F.col("active").cast("bigint").alias("active_subscribers"),
        (F.col("active") * price).cast("bigint").alias("monthly_recurring_revenue_try"),
        (F.try_divide(F.col("cancelled").cast("double"), (F.col("covering") + F.col("cancelled")).cast("double")) * 100.0)
        .alias("daily_churn_rate_pct"),
        cost.alias("average_30d_cac_try"), (cost / F.lit(float(price))).alias("cac_payback_months"))


def _through_month(df: DataFrame, as_of: str) -> DataFrame:
    return df.filter(F.col("ingest_date") <= F.last_day(_day(as_of)))


def _month_ends(versions: DataFrame) -> DataFrame:
    """``versions`` that are in force at the end of a month, with the first such month and the
    first one at whose end they no longer are."""
    return (versions.withColumn("month", month_start("ingest_date")).withColumn("_until", month_start("valid_to"))
            .filter("_until IS NULL OR month < _until"))


def _months(loaded: DataFrame, as_of: str) -> DataFrame:
    first = loaded.agg(month_start(F.min("ingest_date")).alias("lo")).filter("lo IS NOT NULL")
    return first.select(F.explode(F.sequence("lo", month_start(_day(as_of)), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def recurring_revenue_movements_monthly(subscriptions: DataFrame, as_of: str, price: int = DEFAULT_PRICE) -> DataFrame:
    """Each month's change in recurring revenue by what its customers did.

    A customer's balance is the number of its active subscriptions at a month's end. It is
    carried forward from the months in which it changes, so customers have no rows for others.
    """
    loaded = _through_month(subscriptions, as_of)
    active = _month_ends(versions_in_force(loaded, ["_user", "isActive", "isSkip"])).filter(
        is_active_status() & F.col("_user").isNotNull())
    changes = (changes_per_day(active, {"change": (F.col("month"), F.col("_until"), F.lit(1))}, "_user")
               .withColumnRenamed("day", "month").filter("change <> 0"))
    by_month = Window.partitionBy("_user").orderBy("month")
    now = F.col("change") + F.col("before")
    moves = (changes.withColumn("before", F.coalesce(F.sum("change").over(
                 by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("kind", F.when((F.col("before") == 0) & (F.row_number().over(by_month) == 1), "new_try")
                         .when(F.col("before") == 0, "returning_try").when(now == 0, "churned_try")
                         .when(F.col("change") > 0, "expansion_try").otherwise("contraction_try")))
    kinds = ["new_try", "returning_try", "expansion_try", "contraction_try", "churned_try"]
    sums = moves.groupBy("month").agg(*[
        (F.sum(F.when(F.col("kind") == kind, F.col("change"))) * price).alias(kind) for kind in kinds])
    monthly = _months(loaded, as_of).join(sums, "month", "left").fillna(0, kinds)
    total = sum((F.col(kind) for kind in kinds), F.lit(0))
    closing = F.sum(total).over(Window.orderBy("month").rowsBetween(*_SO_FAR))
    return (monthly.withColumn("closing_try", closing.cast("bigint"))
            .select("month", (F.col("closing_try") - total).cast("bigint").alias("opening_try"),
                    *[F.col(kind).cast("bigint").alias(kind) for kind in kinds], "closing_try"))


def subscription_product_mix_monthly(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Subscriptions, units and share of each product at every month's end.

    A version adds its products in the first month that it is in force at the end of and takes
    them away in the month of its successor. A product's totals last until the next change.
    """
    active = _month_ends(versions_in_force(_through_month(subscriptions, as_of), ["isActive", "isSkip", "products"])
                         ).filter(is_active_status())
    listed = active.select("_id", "ingest_date", "month", "_until", F.explode(F.from_json(
        repair_document("products", datetimes=False), PRODUCTS_SCHEMA)).alias("p")).filter("p._product IS NOT NULL")
    units = F.coalesce(F.sum(F.col("p.quantity").try_cast("bigint")), F.lit(0))
    per_version = (listed.groupBy("_id", "ingest_date", "month", "_until", F.col("p._product").alias("product_id"))
                   .agg(units.alias("units")))
    month, until = F.col("month"), F.col("_until")
    changes = changes_per_day(per_version, {
        "_subscriptions": (month, until, F.lit(1)), "_units": (month, until, F.col("units"))}, "product_id"
    ).withColumnRenamed("day", "month")
    by_month = Window.partitionBy("product_id").orderBy("month")
    so_far = by_month.rowsBetween(*_SO_FAR)
    last = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), month_start(_day(as_of)))
    totals = (changes.select("product_id", "month", last.alias("_last"), F.sum("_subscriptions").over(so_far).alias("subscriptions"),
                             F.sum("_units").over(so_far).alias("units"))
              .filter("subscriptions > 0")
              .select(F.explode(F.sequence("month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                      "product_id", "subscriptions", "units"))
    return totals.select("month", "product_id", F.col("subscriptions").cast("bigint"), F.col("units").cast("bigint"),
                         F.try_divide(F.col("units").cast("double"), F.sum("units").over(Window.partitionBy("month")).cast("double"))
                         .alias("unit_share"))
