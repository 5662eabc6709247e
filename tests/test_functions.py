"""Document repair, timestamp parsing and sheet cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.dates import datetime_from_parts, utc_date_from_text
from tidewater.functions.documents import is_valid_json, json_text_fields, repair_document
from tidewater.models import ods
from tidewater.models.facts import order_amounts, price_document
from tidewater.operators.sheet import header_day, unpivot_days


def test_repair_unwraps_calls_and_swaps_quotes(spark):
    df = spark.createDataFrame([
        ("[ObjectId('ab12'), ObjectId('cd34')]",),
        ("{'d': datetime.datetime(2024, 1, 2, 3, 4, 5, 6000)}",),
        ("{'a': None}",),
        (None,)], "doc string")
    out = [r[0] for r in df.select(repair_document("doc")).collect()]
    assert out == ['["ab12", "cd34"]', '{"d": "2024, 1, 2, 3, 4, 5, 6000"}', '{"a": None}', None]
    valid = [r[0] for r in df.select(is_valid_json(repair_document("doc"))).collect()]
    assert valid == [True, True, False, None]


def test_invalid_document_gives_null_fields(spark):
    # Made-up labels: the second has an apostrophe inside a value, as some notes do.
    df = spark.createDataFrame([("{'provider': 'swiftpost'}",),
                                ("{'provider': 'swiftpost', 'note': \"neighbour's door\"}",)], "label string")
    got = [r[0] for r in df.select(json_text_fields(F.replace("label", F.lit("'"), F.lit('"')),
                                                    "provider")["provider"]).collect()]
    assert got == ["swiftpost", None]


def test_order_amounts_rules(spark):
    df = spark.createDataFrame([
        ("{'grossOriginalAmount': 120, 'grossPromoDiscountAmount': 0.0}",),
        ("{'grossOriginalAmount': 10.5, 'grossPromoDiscountAmount': None, 'grossShippingAmount': 5}",),
        (None,)], "price string")
    cols = order_amounts(price_document("price"))
    got = [tuple(r) for r in df.select(*cols.values()).collect()]
    assert got == [(120.0, 0.0, 0.0), (None, None, 0.0), (None, None, 0.0)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_utc_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-01-05 23:30:00.123000",), ("2024-01-05T23:30:00.123Z",),
                                    ("2024-01-06T01:30:00+03:00",), ("2024-01-05T22:00:00-03:00",),
                                    ("garbage",), (None,)], "s string")
        got = [r[0] for r in df.select(utc_date_from_text("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    d = dt.date
    assert got == [d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 6), None, None]


def test_datetime_parts(spark):
    df = spark.createDataFrame([("2024, 1, 2, 9, 30, 15",), ("2024, 1, 3, 14, 5",),
                                ("2024, 13, 1, 0, 0",), ("2024, 1, 3",), ("2024, 2, 30, 1, 1",)], "s string")
    got = [r[0] for r in df.select(datetime_from_parts("s")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 9, 30), dt.datetime(2024, 1, 3, 14, 5), None, None, None]


def test_sheet_headers():
    assert header_day("_2024_01_05") == dt.date(2024, 1, 5)
    assert header_day("2024_1_5") == dt.date(2024, 1, 5)
    assert header_day("__2024_12_31") == dt.date(2024, 12, 31)
    with pytest.raises(ValueError):
        header_day("_2024_13_01")
    with pytest.raises(ValueError):
        header_day("clicks")


def test_unpivot_keeps_numeric_cells_and_drops_nulls(spark):
    sheet = spark.createDataFrame([("Search ", "9,864", 12.5, "2024-01-08"), ("Video", None, 3.0, "2024-01-08")],
                                  "Channel string, _2024_01_01 string, _2024_01_02 double, ingest_date string")
    cells = unpivot_days(sheet.withColumn("ingest_date", F.col("ingest_date").cast("date")))
    assert cells.count() == 3
    spend = ods.ods_marketing_spend(sheet.withColumn("ingest_date", F.col("ingest_date").cast("date")))
    got = sorted(tuple(r) for r in spend.collect())
    assert got == [("Search ", dt.date(2024, 1, 1), 9864.0), ("Search ", dt.date(2024, 1, 2), 12.5),
                   ("Video", dt.date(2024, 1, 2), 3.0)]
    assert ods.ods_marketing_spend(spark.createDataFrame(
        [("x", "1,234.50", "2024-01-08")], "Channel string, _2024_01_01 string, ingest_date string")
        .withColumn("ingest_date", F.col("ingest_date").cast("date"))).first()["spend_amount"] == 1234.5


def test_bad_sheet_header_is_an_error(spark):
    sheet = spark.createDataFrame([("x", "1", "2024-01-08")], "Channel string, total string, ingest_date string")
    with pytest.raises(ValueError):
        ods.ods_marketing_spend(sheet)


def test_quarantine_split_passes_valid_rows_unchanged(spark):
    from tidewater.quality.integrity import malformed_documents, split_malformed
    # Made-up shipment exports: one bare None, one apostrophe inside a value.
    rows = [("h1", "{'collectDate': datetime.datetime(2024, 1, 2, 9, 30)}", "{'provider': 'x'}"),
            ("h2", "{'collectDate': None}", "{'provider': 'x'}"),
            ("h3", "{}", "{'provider': 'x', 'note': \"the neighbour's door\"}"),
            ("h4", None, None)]
    df = spark.createDataFrame(rows, "_id string, details string, label string").withColumn(
        "ingest_date", F.lit("2024-01-02").cast("date"))
    bad = malformed_documents(df, "shipments", ["details", "label"])
    assert sorted((r["record_id"], r["document_column"]) for r in bad.collect()) == [
        ("h2", "details"), ("h3", "label")]
    good = split_malformed(df, ["details", "label"])
    assert sorted(tuple(r) for r in good.collect()) == sorted(
        tuple(r) for r in df.filter(F.col("_id").isin("h1", "h4")).collect())


def test_text_in_brackets_is_kept_and_nested_values_are_not(spark):
    rows = [('{"a": "[DHL] Express", "b": 7}',), ('{"a": [1], "b": {"c": 2}}',), ('{"a": "{x}", "b": null} more',), (None,)]
    fields = json_text_fields("doc", "a", "b")
    found = spark.createDataFrame(rows, "doc string").select(fields.alias("f")).select("f.a", "f.b").collect()
    assert [tuple(r) for r in found] == [("[DHL] Express", "7"), (None, None), (None, None), (None, None)]
