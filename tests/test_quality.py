"""Quality checks against plainer ways to the same result."""

from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.models import dimensions
from tidewater.quality.checks import duplicate_rows


def test_quarantine_accounts_for_every_row(spark, small_dir, tmp_path):
    bad = jobs.quarantine_malformed_documents(spark, small_dir, str(tmp_path / "bad"), str(tmp_path / "valid"))
    for table in ("shop_orders", "subscriptions", "shipments"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        caught = (bad.filter(F.col("source_table") == table)
                  .select(F.col("record_id").alias("_id"), "ingest_date").distinct())
        valid = spark.read.parquet(str(tmp_path / "valid" / table))
        assert valid.columns == rows.columns
        assert valid.count() + rows.join(caught, ["_id", "ingest_date"], "left_semi").count() == rows.count()


def test_customer_row_counts_match_the_dimension(spark, odd_dir):
    tables = [spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in (
        "users", "addresses", "cities", "states", "countries", "neighborhoods")]
    counted = dimensions.dim_customer_row_counts(*tables)
    built = jobs.dim_customer(spark, odd_dir).filter("customer_id IS NOT NULL").groupBy("customer_id").count()
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, built.collect()))


def test_duplicate_rows_tell_null_from_text_and_keep_columns_apart(spark):
    rows = [("a", None), ("a", None), ("a", "null"), ("a", ""), (None, "a"), ('a","b', "c"), ("a", 'b","c')]
    found = duplicate_rows({"t": spark.createDataFrame(rows, "x string, y string")}).first()
    assert (found["total_rows"], found["distinct_rows"], found["duplicate_rows"]) == (7, 6, 1)
