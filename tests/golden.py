"""A small hand-worked shop, made up for the tests: every row loaded on 2024-01-04."""

import datetime as dt

D = dt.date
LOAD = "2024-01-04"
AS_OF = "2024-01-05"


def _rows(spark, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("ingest_date", df["ingest_date"].cast("date"))


def tables(spark):
    t = {}
    t["countries"] = _rows(spark, "_id string, name string, ingest_date string", [("c1", "TURKEY", LOAD)])
    t["states"] = _rows(spark, "_country string, _id string, name string, ingest_date string",
                        [("c1", "s1", "IZMIR", LOAD)])
    t["cities"] = _rows(spark, "_id string, name string, _state string, _country string, ingest_date string",
                        [("k", "Konak", "s1", "c1", LOAD), ("b", "Buca", "s1", "c1", LOAD)])
    t["neighborhoods"] = _rows(
        spark, "_id string, name string, _city string, _country string, postalCode string, ingest_date string",
        [("n1", "Alsancak", "k", "c1", "35220", LOAD), ("n2", "Adatepe", "b", "c1", "35400", LOAD)])
    t["users"] = _rows(spark, "_id string, createdAt string, ingest_date string",
                       [(u, "2023-12-01T09:00:00Z", LOAD) for u in ("u1", "u2", "u3")])
    t["addresses"] = _rows(
        spark, "_id string, _user string, _city string, _state string, _country string, "
               "_neighborhood string, invoiceType string, ingest_date string",
        [("a1", "u1", "k", "s1", "c1", "n1", "individual", LOAD),
         ("a2", "u1", "b", "s1", "c1", "n2", "individual", LOAD),
         ("a3", "u2", "k", "s1", "c1", "n1", "corporate", LOAD)])

    def price(items, discount, shipping):
        parts = [f"'grossOriginalAmount': {items}"]
        if discount is not None:
            parts.append(f"'grossPromoDiscountAmount': {discount}")
        if shipping is not None:
            parts.append(f"'grossShippingAmount': {shipping}")
        return "{" + ", ".join(parts) + "}"

    t["shop_orders"] = _rows(
        spark, "_id string, _user string, _deliveryAddress string, _invoiceAddress string, "
               "createdAt string, oneTimePurchase string, status string, price string, "
               "subscriptions string, ingest_date string",
        [("o1", "u1", "a2", "a2", "2024-01-01T10:00:00Z", "False", "paid", price(100.0, 10.0, 5.0), "[]", LOAD),
         ("o2", "u1", "a2", "a2", "2024-01-02 11:00:00.000000", "False", "paid", price(200.0, 0.0, None), "[]", LOAD),
         ("o3", "u2", "a3", "a3", "2024-01-02T15:00:00+03:00", "False", "DELIVERED", price(50.0, 0.0, 5.0), "[]", LOAD),
         ("o4", "u2", "a3", "a3", "2024-01-03T08:00:00Z", "True", "paid", price(80.0, None, 5.0), "[]", LOAD)])
    t["subscriptions"] = _rows(
        spark, "_id string, _user string, createdAt string, isActive boolean, isSkip boolean, "
               "nextOrderDate string, startDate string, totalQuantity bigint, products string, "
               "ingest_date string",
        [("s1", "u1", "2024-01-01T00:00:00Z", True, False, None, "2024-01-01T08:00:00Z", 2, None, LOAD),
         ("s2", "u1", "2024-01-02T00:00:00Z", True, True, None, "2024-01-02T08:00:00Z", 1, None, LOAD),
         ("s3", "u2", "2024-01-02T00:00:00Z", False, True, None, "2024-01-02T08:00:00Z", 1, None, LOAD),
         ("s4", "u2", "2024-01-04T00:00:00Z", False, False, None, "2024-01-04T08:00:00Z", 1, None, LOAD),
         ("s5", "u3", "2024-01-03T00:00:00Z", True, False, None, "2024-01-03T08:00:00Z", 3, None, LOAD),
         ("s6", "u3", "2024-01-05T00:00:00Z", None, False, None, "2024-01-05T08:00:00Z", 1, None, LOAD)])
    t["shipments"] = _rows(
        spark, "_id string, _order string, _user string, details string, label string, ingest_date string",
        [("h1", "o1", "u1", "{'collectDate': datetime.datetime(2024, 1, 2, 9, 30, 15), "
                            "'deliveryDate': datetime.datetime(2024, 1, 3, 14, 5)}", "{'provider': 'swiftpost'}", LOAD),
         ("h2", "o2", "u1", "{'collectDate': datetime.datetime(2024, 1, 3, 8, 0)}", "{'provider': 'parcelrun'}", LOAD),
         ("h3", "o3", "u2", "{}", "{'provider': 'parcelrun'}", LOAD),
         ("h4", "o4", "u2", "{'collectDate': datetime.datetime(2024, 13, 1, 0, 0)}", None, LOAD)])
    t["marketing_spend"] = _rows(
        spark, "Channel string, _2024_01_02 string, _2024_01_04 string, ingest_date string",
        [("social", "1,200", "1,500", LOAD), ("search", "1,800", "3,000", LOAD)])
    return t
