"""Products that customers subscribe to together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.documents import repair_document
from tidewater.operators.versions import latest_version
from tidewater.reports.subscriptions import PRODUCTS_SCHEMA, is_active_status


def subscribed_product_pairs(subscriptions: DataFrame) -> DataFrame:
    """How many active subscriptions list both products of a pair, and how that compares with chance.

    A subscription's products are paired within its row, in the order of their ids, so the table
    is read once and joined with nothing larger than the catalogue.
    """
    listed = F.from_json(repair_document("products", datetimes=False), PRODUCTS_SCHEMA)
    products = F.array_sort(F.array_distinct(F.filter(F.transform(listed, lambda p: p["_product"]), lambda p: p.isNotNull())))
    baskets = (latest_version(subscriptions, columns=["isActive", "isSkip", "products"]).filter(is_active_status())
               .select(products.alias("products")).filter(F.size("products") > 0))
    single = F.transform("products", lambda p: F.struct(p.alias("product_a"), F.lit(None).cast("string").alias("product_b")))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    none = F.array(F.struct(F.lit(None).cast("string").alias("product_a"), F.lit(None).cast("string").alias("product_b")))
    # One count for each pair, each product (no second one) and all baskets (no product).
    counts = (baskets.select(F.inline(F.concat(none, single, pairs))).groupBy("product_a", "product_b")
              .agg(F.count(F.lit(1)).alias("subscriptions")))
    n = counts.filter("product_a IS NULL").agg(F.max("subscriptions")).scalar()
    each = counts.filter("product_a IS NOT NULL AND product_b IS NULL")
    share_a = each.select("product_a", F.col("subscriptions").alias("_a"))
    share_b = each.select(F.col("product_a").alias("product_b"), F.col("subscriptions").alias("_b"))
    support = F.col("subscriptions") / F.col("n")
    return (counts.filter("product_b IS NOT NULL").join(share_a, "product_a").join(share_b, "product_b").withColumn("n", n)
            .select("product_a", "product_b", "subscriptions", support.alias("support"),
                    (support / ((F.col("_a") / F.col("n")) * (F.col("_b") / F.col("n")))).alias("lift")))
