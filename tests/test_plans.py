"""Physical plans: pushed filters, pruned columns, no Python in SQL-expressible jobs,
and no range join for the daily subscription series."""

import pytest

from tidewater import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_FREE = ["fact_order", "fact_shipment", "dim_customer", "dim_customer_current", "mart_kpis_latest",
               "revenue_monthly_by_city", "rfm_scores", "shipment_status_daily", "marketing_kpis",
               "subscription_cohort_retention", "quarantine_malformed_documents"]


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_subscription_series_has_no_range_join(spark, small_dir):
    text = plan(jobs.mart_subscriptions_daily(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_recent_revenue_pushes_nothing_it_does_not_need(spark, small_dir):
    text = plan(jobs.ods_users(spark, small_dir))
    assert "ReadSchema: struct<_id:string,createdAt:string,ingest_date:date>" in text


def test_filters_reach_the_scan(spark, small_dir):
    df = jobs.fact_order(spark, small_dir).filter("ingest_date >= DATE'2024-12-01'")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(ingest_date), GreaterThanOrEqual(ingest_date" in text
    assert "ReadSchema: struct<_id:string,_user:string,createdAt:string,status:string,price:string" in text


def test_incremental_filter_prunes_day_partitions(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    from tidewater.sources.sinks import overwrite_partitions
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(i % 10)) for i in range(100)]
    target = str(tmp_path / "t")
    overwrite_partitions(spark.createDataFrame(rows, "v int, ingest_date date"), target)
    newer = spark.read.parquet(target).filter(F.col("ingest_date") > F.lit("2024-01-07").cast("date"))
    text = plan(newer)
    assert "PartitionFilters: [isnotnull(ingest_date" in text and "2024-01-07" in text.split("PartitionFilters")[1]
    assert newer.count() == 30


def dt_date(y, m, d):
    import datetime as dt
    return dt.date(y, m, d)

def test_checks_filter_in_the_scan_and_shuffle_no_documents(spark, small_dir):
    assert "PushedFilters: [IsNull(_id)]" in plan(jobs.check_not_null_keys(spark, small_dir))
    text = plan(jobs.exact_duplicate_rows_report(spark, small_dir))
    assert "hashpartitioning(_row" in text and "hashpartitioning(_id" not in text


def test_each_document_is_parsed_once(spark, small_dir):
    from tidewater import jobs
    for job, documents in ((jobs.fact_order, 1), (jobs.ods_shipments, 2), (jobs.fact_shipment, 2)):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == documents, job.__name__
