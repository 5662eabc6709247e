"""Batch jobs: each reads the stage tables below ``root`` and returns a lazy DataFrame.

Every job has the signature ``job(spark, root, **params)``; ``root`` is the folder
holding the stage tables (see :mod:`tidewater.tables`). Reporting jobs take ``as_of``,
the reporting date, which defaults to the last day of the exported history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.models import dimensions, facts, marts, ods, order_shares
from tidewater.plans import changes
from tidewater.quality import builds, checks, integrity
from tidewater.reports import (analyst, approximate, attribution, baskets, customers, history, operations, renewals,
                               subscriptions)
from tidewater.session import fresh_dir
from tidewater.tables import STAGE_TABLES, read_table

# Last load day of the exported history; the default reporting date of every report.
REPORTING_DATE = "2024-12-31"
# Moment the freshness check is taken by default: noon UTC on the day after it.
FRESHNESS_CHECK_TIME = "2025-01-01T12:00:00Z"
GEOGRAPHY = ("cities", "states", "countries", "neighborhoods")
CUSTOMER_SOURCES = ("users", "shop_orders", "subscriptions", "addresses", *GEOGRAPHY)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- operational data store -------------------------------------------------------

def ods_users(spark, root):
    """Users stage rows renamed (user_id, created_at_timestamp), one row per stage row."""
    return ods.ods_users(_t(spark, root, "users"))


def ods_addresses(spark, root):
    """Addresses stage rows renamed to snake-case ids, one row per stage row."""
    return ods.ods_addresses(_t(spark, root, "addresses"))


def ods_countries(spark, root):
    """Countries stage rows renamed, one row per stage row."""
    return ods.ods_countries(_t(spark, root, "countries"))


def ods_states(spark, root):
    """States stage rows renamed, one row per stage row."""
    return ods.ods_states(_t(spark, root, "states"))


def ods_cities(spark, root):
    """Cities stage rows renamed (names kept exactly), one row per stage row."""
    return ods.ods_cities(_t(spark, root, "cities"))


def ods_neighborhoods(spark, root):
    """Neighborhoods stage rows renamed, postal codes kept as text."""
    return ods.ods_neighborhoods(_t(spark, root, "neighborhoods"))


def ods_orders(spark, root):
    """Order exports renamed, with price and subscription documents repaired into JSON text."""
    return ods.ods_orders(_t(spark, root, "shop_orders"))


def ods_subscriptions(spark, root):
    """Subscription exports with the products document repaired into JSON text."""
    return ods.ods_subscriptions(_t(spark, root, "subscriptions"))


def ods_shipments(spark, root):
    """Shipments with carrier and minute-precision collect and delivery times parsed out."""
    return ods.ods_shipments(_t(spark, root, "shipments"))


def ods_marketing_spend(spark, root):
    """The wide spend sheet as (channel, spend_date, spend_amount), every load's cells kept."""
    return ods.ods_marketing_spend(_t(spark, root, "marketing_spend"))


# ---- dimensions and facts ---------------------------------------------------------

def _customer_inputs(spark, root):
    return [_t(spark, root, n) for n in CUSTOMER_SOURCES]


def dim_customer(spark, root):
    """Customer dimension over every landed row, as the published model defines it."""
    return dimensions.dim_customer(*_customer_inputs(spark, root))


def dim_customer_current(spark, root):
    """Customer dimension from the newest version of every record, one row per customer."""
    return dimensions.dim_customer_current(*_customer_inputs(spark, root))


def dim_subscription(spark, root):
    """Current subscription dimension: status and validity dates from each id's newest load."""
    return dimensions.dim_subscription(_t(spark, root, "subscriptions"))


def fact_order(spark, root):
    """Order fact, one row per export row: amounts from the price document, net revenue if paid."""
    return facts.fact_order(_t(spark, root, "shop_orders"))


def fact_order_current(spark, root):
    """The order fact of each order's newest export."""
    return facts.fact_order_current(_t(spark, root, "shop_orders"))


def fact_order_by_subscription(spark, root):
    """Each order's current amounts divided among the subscriptions it served."""
    return order_shares.fact_order_by_subscription(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


def fact_shipment(spark, root):
    """Shipment fact, one row per export row: status, delivery time and carrier."""
    return facts.fact_shipment(_t(spark, root, "shipments"))


def fact_marketing_spend(spark, root):
    """Spend fact, one row per reported sheet cell, with a placeholder clicks column."""
    return facts.fact_marketing_spend(_t(spark, root, "marketing_spend"))


def marketing_spend_current(spark, root):
    """Final spend per channel and day, from the newest sheet load that reports it."""
    return facts.marketing_spend_current(_t(spark, root, "marketing_spend"))


# ---- marts ------------------------------------------------------------------------

def mart_revenue_daily(spark, root):
    """Daily net revenue and delivered-order rows from the order fact (every export row)."""
    return marts.mart_revenue_daily(fact_order(spark, root))


def revenue_daily_current(spark, root):
    """Daily revenue counting each order once, in its latest state."""
    return marts.mart_revenue_daily(fact_order_current(spark, root))


def mart_subscriptions_daily(spark, root, as_of=REPORTING_DATE):
    """Daily active, new and (by definition zero) cancelled subscriptions to the reporting date."""
    return marts.mart_subscriptions_daily(dim_subscription(spark, root), as_of)


def subscriptions_daily_true_cancellations(spark, root, as_of=REPORTING_DATE):
    """Daily subscription series whose cancellations count subscriptions ending that day."""
    return marts.mart_subscriptions_daily(dim_subscription(spark, root), as_of,
                                          count_cancellations=True)


def mart_acquisition_efficiency(spark, root, as_of=REPORTING_DATE):
    """Per spend day: total spend, new subscribers and cost per new subscriber."""
    return marts.mart_acquisition_efficiency(ods_marketing_spend(spark, root),
                                             mart_subscriptions_daily(spark, root, as_of))


def mart_kpis_latest(spark, root, as_of=REPORTING_DATE, price=marts.DEFAULT_PRICE):
    """The KPI row, also published as the temporary view ``mart_kpis_latest``.

    The view holds the plan, not the data, so every read recomputes it.
    """
    dim = dim_subscription(spark, root)
    daily = marts.mart_subscriptions_daily(dim, as_of)
    acquisition = marts.mart_acquisition_efficiency(ods_marketing_spend(spark, root), daily)
    kpis = marts.mart_kpis_latest(dim, daily, acquisition, as_of, price)
    kpis.createOrReplaceTempView("mart_kpis_latest")
    return spark.table("mart_kpis_latest")


# ---- analyst queries --------------------------------------------------------------

def active_subscribers_by_city(spark, root, as_of=REPORTING_DATE, days=30, k=10):
    """Top cities by active, open-ended subscriptions started in the last ``days``."""
    return analyst.active_subscribers_by_city(dim_subscription(spark, root),
                                              dim_customer_current(spark, root), as_of, days, k)


def recent_revenue(spark, root, as_of=REPORTING_DATE, days=5):
    """Daily revenue mart rows of the last ``days`` days, newest first."""
    return analyst.recent_revenue(mart_revenue_daily(spark, root), as_of, days)


def marketing_kpis(spark, root, as_of=REPORTING_DATE, days=5, price=marts.DEFAULT_PRICE):
    """Per recent day and channel: spend, the day's new subscribers, CAC and payback months."""
    return analyst.marketing_kpis(ods_marketing_spend(spark, root),
                                  dim_subscription(spark, root), as_of, days, price)


# ---- customer analytics -----------------------------------------------------------

def revenue_monthly_by_city(spark, root):
    """Orders and net revenue per month and customer city, each order in its current state."""
    return customers.revenue_monthly_by_city(fact_order_current(spark, root),
                                             dim_customer_current(spark, root))


def customer_lifetime_value(spark, root):
    """Per customer: orders, paid orders, net revenue, first and last order dates."""
    return customers.customer_lifetime_value(fact_order_current(spark, root))


def order_count_distribution(spark, root):
    """How many users placed n distinct orders, for every n that occurs."""
    return customers.order_count_distribution(_t(spark, root, "users"), _t(spark, root, "shop_orders"))


def repeat_purchase_rate_monthly(spark, root):
    """Per month: buying customers and the share who had bought before."""
    return customers.repeat_purchase_rate_monthly(fact_order_current(spark, root))


def top_customers_by_revenue(spark, root, k=20):
    """The ``k`` customers with the highest net revenue, ranked."""
    return customers.top_customers_by_revenue(fact_order_current(spark, root), k)


def rfm_scores(spark, root, as_of=REPORTING_DATE):
    """Recency, frequency and monetary value per buying customer with quintile scores."""
    return customers.rfm_scores(fact_order_current(spark, root), as_of)


def reorder_interval_distribution(spark, root):
    """Histogram of days between a customer's consecutive paid orders."""
    return customers.reorder_interval_distribution(fact_order_current(spark, root))


def customers_by_city(spark, root):
    """Per city: customers, active subscribers and orders."""
    return customers.customers_by_city(dim_customer_current(spark, root))


def customer_cohort_revenue(spark, root, as_of=REPORTING_DATE):
    """Cumulative net revenue per customer of each signup-month cohort, by months since signup."""
    return customers.customer_cohort_revenue(fact_order_current(spark, root),
                                             dim_customer_current(spark, root), as_of)


def customer_household_clusters(spark, root):
    """Groups of users linked by ordering to each other's addresses."""
    return customers.customer_household_clusters(_t(spark, root, "shop_orders"),
                                                 _t(spark, root, "addresses"))


# ---- subscription analytics -------------------------------------------------------

def subscription_cohort_retention(spark, root, as_of=REPORTING_DATE):
    """Monthly retention of start-month cohorts of subscriptions."""
    return subscriptions.subscription_cohort_retention(dim_subscription(spark, root), as_of)


def monthly_churn_rate(spark, root, as_of=REPORTING_DATE):
    """Cancellations in each month over subscriptions active at its start."""
    return subscriptions.monthly_churn_rate(dim_subscription(spark, root), as_of)


def subscription_survival_curve(spark, root, as_of=REPORTING_DATE):
    """Kaplan-Meier survival of subscription lifetimes, running ones censored."""
    return subscriptions.subscription_survival_curve(dim_subscription(spark, root), as_of)


def subscription_events_monthly(spark, root):
    """Monthly starts, skips, resumptions and cancellations across export versions."""
    return subscriptions.subscription_events_monthly(_t(spark, root, "subscriptions"))


def subscribed_product_demand(spark, root):
    """Per product: active subscriptions listing it and units committed."""
    return subscriptions.subscribed_product_demand(_t(spark, root, "subscriptions"))


def subscription_status_history(spark, root):
    """Every subscription's statuses with validity dates, to report any past day as then known."""
    return subscriptions.subscription_status_history(_t(spark, root, "subscriptions"))


def skip_rate_monthly(spark, root, as_of=REPORTING_DATE):
    """Per month: subscriptions active at its start and the share that skipped a delivery."""
    return subscriptions.skip_rate_monthly(_t(spark, root, "subscriptions"), as_of)


def upcoming_orders_by_day(spark, root, as_of=REPORTING_DATE):
    """Expected renewal orders per day from active subscriptions' next order dates."""
    return subscriptions.upcoming_orders_by_day(_t(spark, root, "subscriptions"), as_of)


# ---- operations and marketing -----------------------------------------------------

def carrier_delivery_performance(spark, root):
    """Per carrier: shipments, deliveries, mean delivery hours, share within 72 hours."""
    return operations.carrier_delivery_performance(_t(spark, root, "shipments"))


def carrier_delay_by_city(spark, root):
    """Delivery hours per carrier and customer city, to see regional carrier problems."""
    return operations.carrier_delay_by_city(*(
        _t(spark, root, name) for name in ("shipments", "shop_orders", "addresses", "cities")))


def discount_usage_monthly(spark, root):
    """Per month of paid orders: discounted orders, discount total and share."""
    return operations.discount_usage_monthly(fact_order_current(spark, root))


def order_outcomes_monthly(spark, root):
    """Per order month: orders by current status and the share paid for."""
    return operations.order_outcomes_monthly(fact_order_current(spark, root))


def order_status_transitions(spark, root):
    """Counts of status changes between consecutive versions of each order."""
    return operations.order_status_transitions(_t(spark, root, "shop_orders"))


def shipment_status_daily(spark, root, as_of=REPORTING_DATE):
    """Shipments per status at the end of every load day."""
    return operations.shipment_status_daily(_t(spark, root, "shipments"), as_of)


def channel_spend_weekly(spark, root):
    """Weekly spend per channel and its share of the week."""
    return operations.channel_spend_weekly(marketing_spend_current(spark, root))


def spend_restatements(spark, root):
    """Spend cells that a later sheet load reported with a different amount."""
    return operations.spend_restatements(ods.spend_cells(_t(spark, root, "marketing_spend")))


# ---- integrity reports and data-quality checks ------------------------------------

def invalid_shipment_datetimes(spark, root):
    """Collect or delivery date-times whose parts form no valid date-time."""
    return integrity.invalid_shipment_datetimes(_t(spark, root, "shipments"))


def orphan_shipments(spark, root):
    """Shipments naming an order id that no order export carries."""
    return integrity.orphan_shipments(_t(spark, root, "shipments"), _t(spark, root, "shop_orders"))


def orders_without_shipment(spark, root):
    """Paid or delivered orders for which no shipment was ever exported."""
    return integrity.orders_without_shipment(fact_order_current(spark, root),
                                             _t(spark, root, "shipments"))


def address_geo_integrity(spark, root):
    """Addresses with missing, unknown or inconsistent geography references."""
    return integrity.address_geo_integrity(_t(spark, root, "addresses"),
                                           _t(spark, root, "neighborhoods"), _t(spark, root, "cities"))


def cross_user_delivery_orders(spark, root):
    """Orders delivered to an address that belongs to another customer."""
    return integrity.cross_user_delivery_orders(_t(spark, root, "shop_orders"),
                                                _t(spark, root, "addresses"))


def check_unique_keys(spark, root):
    """Key values occurring more than once in the customer, subscription and order models."""
    customers = dimensions.dim_customer_row_counts(
        *[_t(spark, root, n) for n in ("users", "addresses", "cities", "states", "countries", "neighborhoods")])
    return (checks.repeated_keys(customers, "dim_customer", "customer_id")
            .unionByName(checks.check_unique(dim_subscription(spark, root), "dim_subscription",
                                             "subscription_id"))
            .unionByName(checks.check_unique(fact_order(spark, root), "fact_order", "order_id")))


def check_not_null_keys(spark, root):
    """NULL key counts in the customer, subscription and order models."""
    fact = fact_order(spark, root)
    return (checks.count_nulls(dim_customer(spark, root), "dim_customer", "customer_id")
            .unionByName(checks.count_nulls(dim_subscription(spark, root), "dim_subscription",
                                            "subscription_id"))
            .unionByName(checks.count_nulls(fact, "fact_order", "order_id"))
            .unionByName(checks.count_nulls(fact, "fact_order", "customer_id")))


def check_order_customer_relationship(spark, root):
    """Order rows whose customer is missing from the customer dimension."""
    return checks.order_customer_violations(fact_order(spark, root), dim_customer(spark, root))


def check_source_freshness(spark, root, now=FRESHNESS_CHECK_TIME):
    """Age of each source's newest load against warn (24 h) and error (48 h) limits."""
    return checks.source_freshness({n: _t(spark, root, n) for n in STAGE_TABLES}, now)


def exact_duplicate_rows_report(spark, root):
    """Exact repeated rows per stage table, the trace of loads landed twice."""
    return checks.duplicate_rows({n: _t(spark, root, n) for n in STAGE_TABLES})


def late_arriving_rows_report(spark, root):
    """Days between a record's creation and its first load, per table."""
    return checks.export_lag({n: _t(spark, root, n) for n in ("users", "subscriptions", "shop_orders")})


def quarantine_malformed_documents(spark, root, target=None, valid_target=None):
    """Write the malformed document rows to a quarantine table and return that table.

    Rows whose documents are all valid are written unchanged below ``valid_target``, one
    folder per source table, for cleansing to go on with. Both folders default to new ones
    under the shared checkpoint directory.
    """
    tables = {t: _t(spark, root, t) for t in integrity.DOCUMENT_COLUMNS}
    target = target or fresh_dir(spark, "quarantine")
    valid_target = valid_target or fresh_dir(spark, "valid-rows")
    integrity.quarantine_report(tables).write.mode("overwrite").parquet(target)
    for name, columns in integrity.DOCUMENT_COLUMNS.items():
        integrity.split_malformed(tables[name], columns).write.mode("overwrite").parquet(f"{valid_target}/{name}")
    return spark.read.parquet(target)


# ---- history as it was known, renewals and baskets --------------------------------

def kpi_history_daily(spark, root, as_of=REPORTING_DATE, price=marts.DEFAULT_PRICE):
    """The KPI row that each day's refresh would have reported."""
    return history.kpi_history_daily(_t(spark, root, "subscriptions"), _t(spark, root, "marketing_spend"), as_of, price)


def recurring_revenue_movements_monthly(spark, root, as_of=REPORTING_DATE, price=marts.DEFAULT_PRICE):
    """Monthly change in recurring revenue by new, returning, growing, shrinking and lost customers."""
    return history.recurring_revenue_movements_monthly(_t(spark, root, "subscriptions"), as_of, price)


def subscription_product_mix_monthly(spark, root, as_of=REPORTING_DATE):
    """Subscriptions, units and share of each product at every month's end."""
    return history.subscription_product_mix_monthly(_t(spark, root, "subscriptions"), as_of)


def overdue_renewals(spark, root, as_of=REPORTING_DATE):
    """Announced renewals without an order on their day, and when the next order came."""
    return renewals.overdue_renewals(_t(spark, root, "subscriptions"), _t(spark, root, "shop_orders"), as_of)


def subscribed_product_pairs(spark, root):
    """Pairs of products in active subscriptions, with support and lift."""
    return baskets.subscribed_product_pairs(_t(spark, root, "subscriptions"))


# ---- end-to-end refresh -----------------------------------------------------------

def refresh_warehouse(spark, root, as_of=REPORTING_DATE, price=marts.DEFAULT_PRICE, target=None):
    """Build every layer from the stage tables below ``root`` into ``target``.

    ``target`` defaults to a new folder under the shared checkpoint directory. Returns
    the KPI row, published as the view ``mart_kpis_latest``.
    """
    from tidewater.plans.warehouse import refresh_warehouse as run
    return run(spark, root, target or fresh_dir(spark, "warehouse"), as_of, price)


def store_models_clustered(spark, root, as_of=REPORTING_DATE, target=None):
    """Store every warehouse table arranged by its lookup columns and report each one's files."""
    from tidewater.plans.storage import store_models
    return store_models(spark, root, target or fresh_dir(spark, "models"), as_of)


# ---- approximate statistics -------------------------------------------------------

def approx_distinct_customers_daily(spark, root):
    """Estimated distinct ordering users per order date (HyperLogLog)."""
    return approximate.approx_distinct_customers_daily(_t(spark, root, "shop_orders"))


def approx_delivery_time_quantiles(spark, root):
    """Approximate p50, p90 and p99 delivery hours per carrier."""
    return approximate.approx_delivery_time_quantiles(_t(spark, root, "shipments"))


def approx_heavy_customers(spark, root):
    """Users holding at least 1% of shipment rows, with approximate counts."""
    return approximate.approx_heavy_customers(_t(spark, root, "shipments"))


# ---- changes between loads and builds ---------------------------------------------

# Last load day of the older build that a new one is compared with by default.
PREVIOUS_BUILD = "2024-11-30"


def stage_change_log(spark, root, target=None):
    """Bring the change log at ``target`` (default: a new one) up to date and return it."""
    target = target or fresh_dir(spark, "change-log")
    changes.extend_change_log(spark, root, target)
    return changes.read_change_log(spark, target)


def compare_warehouse_builds(spark, root, previous=PREVIOUS_BUILD):
    """Differences between the customers, subscriptions and orders built from loads up to ``previous`` and from all."""
    def build(*names, model):
        tables = [_t(spark, root, n) for n in names]
        loaded = [t.filter(F.col("ingest_date") <= F.lit(previous).cast("date")) for t in tables]
        return model(*loaded), model(*tables)

    return builds.compare_all({
        "dim_customer_current": ("customer_id", *build(*CUSTOMER_SOURCES, model=dimensions.dim_customer_current)),
        "dim_subscription": ("subscription_id", *build("subscriptions", model=dimensions.dim_subscription)),
        "fact_order_current": ("order_id", *build("shop_orders", model=facts.fact_order_current))})


# ---- marketing channels -----------------------------------------------------------

def _attribution(spark, root):
    """Subscriptions with their channel, and acquisition by month and channel."""
    clicks = attribution.readable_clicks(_t(spark, root, "ad_clicks"))
    attributed = attribution.attributed_subscriptions(dim_subscription(spark, root), clicks)
    spend = attribution.channel_spend_daily(_t(spark, root, "marketing_spend"))
    return attributed, attribution.channel_acquisition_monthly(attributed, clicks, spend)


def channel_acquisition_monthly(spark, root):
    """Clicks, new subscriptions, spend and acquisition cost per month and channel, by last click."""
    return _attribution(spark, root)[1]


def channel_payback(spark, root, as_of=REPORTING_DATE):
    """How much of its monthly spend each channel has earned back, and after how many months."""
    attributed, acquisition = _attribution(spark, root)
    return attribution.channel_payback(acquisition, attributed, fact_order_by_subscription(spark, root), as_of)


# ---- models -----------------------------------------------------------------------

# Cutoff of the churn-risk scoring; the next 90 days of exports are held out.
CHURN_CUTOFF = "2024-06-30"


def churn_risk_scores(spark, root, cutoff=CHURN_CUTOFF):
    """Risk that each subscription active at the cutoff is cancelled in the next 90 days."""
    from tidewater.learn.churn import churn_risk_scores as score
    return score(_t(spark, root, "subscriptions"), _t(spark, root, "shop_orders"), cutoff)


def spend_signup_regression(spark, root):
    """Least-squares coefficients of daily new subscriptions on each channel's spend."""
    from tidewater.learn.regression import spend_signup_regression as fit
    return fit(marketing_spend_current(spark, root), dim_subscription(spark, root))


def daily_revenue_forecast(spark, root, as_of=REPORTING_DATE):
    """Expected renewals and net revenue for the 28 days after the reporting date."""
    from tidewater.learn.forecast import daily_revenue_forecast as forecast
    return forecast(_t(spark, root, "shop_orders"), _t(spark, root, "subscriptions"), as_of)


def customer_segments_clustering(spark, root, as_of=REPORTING_DATE):
    """K-means customer segments over ordering, revenue and subscription behaviour."""
    from tidewater.learn.segments import customer_segments
    return customer_segments(_t(spark, root, "users"), _t(spark, root, "shop_orders"),
                             _t(spark, root, "subscriptions"), as_of)
