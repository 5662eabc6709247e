"""Hand-worked rows for values at the edge of what the exports hold; all made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.functions.dates import utc_date_from_text
from tidewater.functions.documents import is_valid_json, json_text_fields, repair_document
from tidewater.learn.regression import spend_signup_regression
from tidewater.models.ods import ods_marketing_spend, shipment_fields
from tidewater.operators.versions import latest_version
from tidewater.reports.operations import carrier_delivery_performance, delivery_minutes
from tidewater.reports.subscriptions import subscription_cohort_retention
from tidewater.sources.sinks import VERSION, read_current_version, write_new_version
from tidewater.tables import read_table


@pytest.mark.parametrize("text,day", [
    ("2024-01-05", "2024-01-05"), ("2024-01-05T10:22", "2024-01-05"), ("2024-01-05T01:22:33+03", "2024-01-04"),
    ("2024-01-05T23:30-0300", "2024-01-06"), ("2024-01-05 10:22:33.123000", "2024-01-05"), ("soon", None)])
def test_dates_in_short_forms(spark, text, day):
    found = spark.createDataFrame([(text,)], "t string").select(utc_date_from_text("t")).first()[0]
    assert found == (day and dt.date.fromisoformat(day))


@pytest.mark.parametrize("text,provider,valid", [
    ('{"provider": "a"}', "a", True), ('{"provider": {"n": "a"}}', None, True), ('{"provider": ["a"]}', None, True),
    ('{"provider": "a"} and more', None, False), ('{"provider": "a"} {"b": 1}', None, False),
    ('{"provider": "a", "b": 1, "b": 2}', "a", True), ('{"provider": None}', None, False), ("", None, False)])
def test_documents_are_one_json_object(spark, text, provider, valid):
    row = spark.createDataFrame([(text,)], "t string").select(
        json_text_fields("t", "provider")["provider"], is_valid_json("t")).first()
    assert tuple(row) == (provider, valid)


def test_empty_datetime_is_unwrapped(spark):
    doc = "{'a': datetime.datetime(), 'b': datetime.datetime(2024, 1, 5, 10, 2)}"
    text = spark.createDataFrame([(doc,)], "t string").select(repair_document("t")).first()[0]
    assert text == '{"a": "", "b": "2024, 1, 5, 10, 2"}'


def test_carrier_without_timed_shipments(spark):
    rows = [("s1", "{}", "{'provider': 'slow'}", dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "_id string, details string, label string, ingest_date date")
    row = carrier_delivery_performance(df).first()
    assert (row.carrier, row.shipments, row.avg_delivery_hours, row.share_within_72h) == ("slow", 1, None, None)


def test_end_after_the_reporting_date_is_not_yet_lost(spark):
    rows = [(dt.date(2024, 10, 3), dt.date(2024, 11, 20)), (dt.date(2024, 10, 4), dt.date(2024, 11, 10))]
    dim = spark.createDataFrame(rows, "start_date date, end_date date")
    retained = {r.month_offset: r.retained for r in subscription_cohort_retention(dim, "2024-11-15").collect()}
    assert retained == {0: 2, 1: 1}


def test_channels_that_differ_in_case_alone(spark):
    rows = [(f"2024-01-{d:02d}", c, float(v)) for d in range(1, 9) for c, v in (("Ads", d), ("ads", d * d))]
    spend = spark.createDataFrame(rows, "spend_date string, channel string, spend_amount double").withColumn(
        "spend_date", F.to_date("spend_date"))
    starts = [(dt.date(2024, 1, d),) for d in range(1, 9) for _ in range(3 + 2 * d)]
    found = spend_signup_regression(spend, spark.createDataFrame(starts, "start_date date"))
    terms = {r.term: r.coefficient for r in found.collect()}
    assert terms == {"intercept": pytest.approx(3), "Ads": pytest.approx(2), "ads": pytest.approx(0, abs=1e-8)}


def test_half_written_version_is_ignored(spark, tmp_path):
    target = str(tmp_path / "table")
    write_new_version(spark.range(10), target)
    spark.range(1).withColumn(VERSION, F.lit(2)).write.mode("append").partitionBy(VERSION).parquet(target)
    assert read_current_version(spark, target).count() == 10
    write_new_version(spark.range(11), target)
    assert read_current_version(spark, target).count() == 11


def test_city_delays_cover_every_timed_shipment(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        rows = jobs.carrier_delay_by_city(spark, root).collect()
        timed = delivery_minutes(shipment_fields(latest_version(read_table(spark, root, "shipments"))))
        assert sum(r.shipments_timed for r in rows) == timed.filter("minutes IS NOT NULL").count()
        assert len({(r.carrier, r.city_id) for r in rows}) == len(rows)
        assert any(r.city_name for r in rows)
