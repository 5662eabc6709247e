"""Customer analytics over the current order fact and customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.functions.money import CENTS
from tidewater.models.facts import PAID_STATUSES, paid_orders
from tidewater.operators.graph import connected_components
from tidewater.operators.ranking import global_ntile
from tidewater.operators.versions import latest_version


def revenue_monthly_by_city(fact_current: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders and net revenue per month and customer city (NULL city is a group).

    Orders are first summed per customer and month, so even a customer holding a large
    share of all orders is a handful of rows before the join to the dimension.
    """
    per_customer = (fact_current.filter(F.col("order_date").isNotNull())
                    .groupBy("customer_id", month_start("order_date").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_orders"),
                         F.sum(F.col("net_revenue").cast(CENTS)).alias("_net")))
    cities = dim_customer.select(F.col("customer_id").alias("_cid"), "city_name")
    joined = per_customer.join(cities, per_customer["customer_id"] == cities["_cid"], "left")
    return (joined.groupBy("month", "city_name")
            .agg(F.sum("_orders").cast("bigint").alias("orders"),
                 F.coalesce(F.sum("_net").cast("double"), F.lit(0.0)).alias("net_revenue_try")))


def customer_lifetime_value(fact_current: DataFrame) -> DataFrame:
    """Per customer id: orders, paid orders, net revenue and first and last order dates."""
    return (fact_current.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("payment_status").isin(*PAID_STATUSES)).cast("bigint").alias("paid_orders"),
                 F.coalesce(F.sum(F.col("net_revenue").cast(CENTS)).cast("double"), F.lit(0.0))
                 .alias("net_revenue_try"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def order_count_distribution(users: DataFrame, orders: DataFrame) -> DataFrame:
    """How many users placed n distinct orders, for every n that occurs (0 included)."""
    ids = users.select(F.col("_id").alias("user_id")).distinct()
    per_user = (orders.filter(F.col("_user").isNotNull()).select("_user", "_id").distinct()
                .groupBy(F.col("_user").alias("user_id")).agg(F.count(F.lit(1)).alias("n")))
    counted = ids.join(per_user, "user_id", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    return (counted.groupBy(F.col("n").cast("bigint").alias("orders_per_customer"))
            .agg(F.count(F.lit(1)).alias("customers")))


def repeat_purchase_rate_monthly(fact_current: DataFrame) -> DataFrame:
    """Per month: buying customers and the share who had bought before the month."""
    paid = paid_orders(fact_current)
    first = paid.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    months = paid.select("customer_id", month_start("order_date").alias("month")).distinct()
    flagged = months.join(first, "customer_id").withColumn("_repeat", F.col("_first") < F.col("month"))
    return (flagged.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if("_repeat").cast("bigint").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("active_customers")))


def top_customers_by_revenue(fact_current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest net revenue; ties by customer id."""
    totals = (fact_current.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.coalesce(F.sum(F.col("net_revenue").cast(CENTS)).cast("double"), F.lit(0.0))
                   .alias("net_revenue_try"),
                   F.count(F.lit(1)).alias("orders")))
    order = [F.col("net_revenue_try").desc(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "customer_id", "net_revenue_try", "orders")
            .orderBy("rank"))


def rfm_scores(fact_current: DataFrame, as_of: str, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per buying customer with quintile scores."""
    paid = paid_orders(fact_current)
    gross = F.col("items_total") - F.col("discount_total") + F.col("shipping_fee")
    per_customer = (paid.groupBy("customer_id")
                    .agg(F.max("order_date").alias("_last"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.coalesce(F.sum(F.when(F.col("items_total").isNotNull()
                                                 & F.col("discount_total").isNotNull(),
                                                 gross.cast(CENTS))).cast("double"),
                                    F.lit(0.0)).alias("monetary"))
                    .withColumn("recency_days",
                                F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("int")))
    cid = F.col("customer_id").asc()
    scored = global_ntile(per_customer, [F.col("recency_days").desc(), cid], buckets, "r_score")
    scored = global_ntile(scored, [F.col("frequency").asc(), cid], buckets, "f_score")
    scored = global_ntile(scored, [F.col("monetary").asc(), cid], buckets, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def reorder_interval_distribution(fact_current: DataFrame) -> DataFrame:
    """Histogram of days between a customer's consecutive paid orders.

    Orders are first counted per customer and day: c orders on one day give c - 1 gaps
    of 0 days, and consecutive order days one gap each. The per-customer window then
    sees at most one row per calendar day, however many orders a customer holds.
    """
    per_day = (paid_orders(fact_current).groupBy("customer_id", "order_date")
               .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = per_day.withColumn("_prev", F.lag("order_date").over(w))
    same_day = gaps.filter(F.col("c") > 1).select(F.lit(0).alias("gap_days"),
                                                  (F.col("c") - 1).alias("n"))
    between = gaps.filter(F.col("_prev").isNotNull()).select(
        F.datediff("order_date", "_prev").alias("gap_days"), F.lit(1).cast("bigint").alias("n"))
    return (same_day.unionByName(between).groupBy(F.col("gap_days").cast("int").alias("gap_days"))
            .agg(F.sum("n").cast("bigint").alias("gaps")))


def customers_by_city(dim_customer: DataFrame) -> DataFrame:
    """Per city (NULL a group): customers, active subscribers and orders."""
    return (dim_customer.groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if("is_active_subscriber").cast("bigint").alias("subscribers"),
                 F.sum("total_orders").cast("bigint").alias("orders")))


def household_links(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """User pairs linked by an order to an address whose latest owner is another user.

    Orders are reduced to distinct (user, address) pairs before the join, so a user
    with a very large number of orders to a few addresses adds only a few rows.
    """
    used = (orders.filter(F.col("_user").isNotNull())
            .select("_user", F.explode(F.array("_deliveryAddress", "_invoiceAddress")).alias("_addr"))
            .filter(F.col("_addr").isNotNull()).distinct())
    owners = latest_version(addresses, columns=["_user"]).select(F.col("_id").alias("_addr"), F.col("_user").alias("_owner"))
    return (used.join(owners, "_addr")
            .filter(F.col("_owner").isNotNull() & (F.col("_owner") != F.col("_user")))
            .select(F.col("_user").alias("src"), F.col("_owner").alias("dst")).distinct())


def customer_household_clusters(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Connected groups of users linked through each other's addresses."""
    comps = connected_components(household_links(orders, addresses))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size")


def customer_cohort_revenue(fact_current: DataFrame, dim_customer: DataFrame, as_of: str) -> DataFrame:
    """Cumulative net revenue per customer of each signup-month cohort, month by month.

    Customers with a signup date form cohorts by signup month; for every month offset
    from 0 up to the reporting month, ``revenue_try`` is the cohort's net revenue from
    orders dated in that month (orders dated before the signup month count in month 0),
    ``cumulative_revenue_try`` its running total and ``revenue_per_customer_try`` that
    total over the cohort size. Orders are summed per customer and month before the
    join, so no customer's order volume reaches the join.
    """
    customers = (dim_customer.filter(F.col("created_at_date").isNotNull())
                 .select("customer_id", month_start("created_at_date").alias("cohort_month")))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = (fact_current.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", month_start("order_date").alias("_month"))
               .agg(F.sum(F.col("net_revenue").cast(CENTS)).alias("_net")))
    offset = F.greatest(F.lit(0), F.months_between("_month", "cohort_month").cast("int"))
    per_offset = (monthly.join(customers, "customer_id")
                  .groupBy("cohort_month", offset.alias("month_offset"))
                  .agg(F.sum("_net").alias("_net")))
    last = F.months_between(month_start(F.lit(as_of).cast("date")), F.col("cohort_month")).cast("int")
    grid = (sizes.filter(F.col("cohort_month") <= F.lit(as_of).cast("date"))
            .withColumn("month_offset", F.explode(F.sequence(F.lit(0), last))))
    running = (Window.partitionBy("cohort_month").orderBy("month_offset")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    revenue = F.coalesce(F.col("_net"), F.lit(0).cast(CENTS))
    return (grid.join(per_offset, ["cohort_month", "month_offset"], "left")
            .withColumn("_cum", F.sum(revenue).over(running))
            .select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                    revenue.cast("double").alias("revenue_try"),
                    F.col("_cum").cast("double").alias("cumulative_revenue_try"),
                    (F.col("_cum").cast("double") / F.col("cohort_size")).alias("revenue_per_customer_try")))
