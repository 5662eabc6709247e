"""Streaming state: newest version wins regardless of arrival order, across a restart."""

import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from tidewater.streaming import reports
from tidewater.streaming.latest import latest_version_changes
from tidewater.streaming.sinks import fold_into_table, latest_table_version

D = dt.date
SCHEMA = ("_id string, _user string, _deliveryAddress string, _invoiceAddress string, createdAt string, "
          "oneTimePurchase string, status string, price string, subscriptions string, ingest_date date")


def order(i, status, created, load, items=100.0):
    return (i, "u1", None, None, created, "False", status,
            f"{{'grossOriginalAmount': {items}, 'grossPromoDiscountAmount': 0.0}}", "[]", load)


def test_revenue_stream_retracts_older_versions_and_survives_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up order exports. Load 3 arrives before load 2: o1's newer version must win.
    loads = [
        [order("o1", "paid", "2024-01-01T10:00:00Z", D(2024, 1, 1)),
         order("o2", "paid", "2024-01-01T11:00:00Z", D(2024, 1, 1), 50.0)],
        [order("o1", "DELIVERED", "2024-01-01T10:00:00Z", D(2024, 1, 3)),
         order("o2", "paid", "2024-01-02T11:00:00Z", D(2024, 1, 3), 50.0)],
        [order("o1", "paid", "2024-01-01T10:00:00Z", D(2024, 1, 2)),
         order("o1", "paid", "2024-01-01T10:00:00Z", D(2024, 1, 2))],
    ]

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        q = reports.start_revenue_daily(stream, out, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    spark.createDataFrame(loads[0], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run()
    first = {r["date"]: tuple(r)[1:] for r in reports.read_revenue_daily(spark, out).collect()}
    assert first == {D(2024, 1, 1): (150.0, 0)}
    for rows in loads[1:]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run()  # restarted from the checkpoint
    final = {r["date"]: tuple(r)[1:] for r in reports.read_revenue_daily(spark, out).collect()}
    assert final == {D(2024, 1, 1): (0.0, 1), D(2024, 1, 2): (50.0, 0)}


def test_csv_stream_lands_each_file_once(spark, tmp_path):
    watch, target, ckpt = tmp_path / "watch", str(tmp_path / "stage"), str(tmp_path / "ckpt")

    def drop(day, rows):
        (watch / day).mkdir(parents=True)
        (watch / day / "users.csv").write_text('"_id","createdAt"\n' + "".join(
            f'"{r}","2024-01-01T00:00:00Z"\n' for r in rows), encoding="utf-8")

    def run():
        q = reports.start_stage_csv_stream(spark, f"{watch}/*/users.csv", "_id string, createdAt string",
                                           target, ckpt)
        q.awaitTermination()

    drop("2024-01-01", ["u1", "u1"])
    run()
    drop("2024-01-02", ["u2"])
    run()
    run()
    got = sorted((r["_id"], r["ingest_date"]) for r in spark.read.parquet(target).collect())
    assert got == [("u1", D(2024, 1, 1)), ("u1", D(2024, 1, 1)), ("u2", D(2024, 1, 2))]
    assert spark.read.parquet(target).filter(F.col("ingest_date").isNull()).count() == 0


def test_shipment_upserts_survive_compaction_and_restart(spark, tmp_path):
    import datetime as dt2
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "_id string, _order string, _user string, details string, label string, ingest_date date"
    collected = "{'collectDate': datetime.datetime(2024, 1, 2, 9, 30)}"
    delivered = ("{'collectDate': datetime.datetime(2024, 1, 2, 9, 30), "
                 "'deliveryDate': datetime.datetime(2024, 1, 4, 8, 0)}")
    # Made-up shipment exports, one file per load; h1's newest version arrives before an older one.
    loads = [[("h1", "o1", "u1", "{}", "{'provider': 'a'}", D(2024, 1, 1))],
             [("h2", "o2", "u1", "{}", "{'provider': 'b'}", D(2024, 1, 2))],
             [("h1", "o1", "u1", delivered, "{'provider': 'a'}", D(2024, 1, 4))],
             [("h1", "o1", "u1", collected, "{'provider': 'a'}", D(2024, 1, 3))],
             [("h2", "o2", "u1", collected, "{'provider': 'b'}", D(2024, 1, 5)),
              ("h2", "o2", "u1", collected, "{'provider': 'b'}", D(2024, 1, 5))]]

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        q = reports.start_shipment_latest_status(stream, out, ckpt, compact_every=2)
        q.awaitTermination()
        assert q.exception() is None

    for rows in loads[:3]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    run()
    for rows in loads[3:]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    run()
    got = sorted((r["shipment_id"], r["latest_status"], r["delivered_at"], r["ingest_date"])
                 for r in reports.read_shipment_latest_status(spark, out).collect())
    assert got == [("h1", "delivered", dt2.datetime(2024, 1, 4, 8, 0), D(2024, 1, 4)),
                   ("h2", "in_transit", None, D(2024, 1, 5))]
    assert (tmp_path / "out" / "base").exists()


def test_changes_of_a_replayed_batch_are_the_same(spark, tmp_path):
    state, schema = str(tmp_path / "state"), "id string, load int, v string"
    # Made-up loads: repeats, a record without an id, and an older version that comes late.
    loads = [[("a", 1, "x"), ("a", 2, "y"), (None, 1, "n")], [("a", 2, "y"), ("b", 1, None)],
             [("a", 3, "z"), (None, 2, "m"), ("b", 0, "late")]]
    changes = [{("a", 1, 2, "y"), (None, 1, 1, "n")}, {("b", 1, 1, None)},
               {("a", -1, 2, "y"), ("a", 1, 3, "z"), (None, -1, 1, "n"), (None, 1, 2, "m")}]
    for batch_id in (0, 1, 1, 2, 2):
        rows = latest_version_changes(spark.createDataFrame(loads[batch_id], schema), batch_id, state, "id", "load").collect()
        assert len(rows) == len(changes[batch_id])
        assert {(r["id"], r["sign"], r["load"], r["v"]) for r in rows} == changes[batch_id]


def test_folded_days_are_summed_by_many_tasks_and_stored_in_one_file(spark, tmp_path):
    out, adaptive = str(tmp_path / "out"), spark.conf.get("spark.sql.adaptive.enabled")
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    fold = fold_into_table(out, ["day"], ["n"], keep=lambda df: df.withColumn("task", task("day")))
    # Adaptive execution would merge such small partitions; stateful streams run without it.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fold(spark.range(200).selectExpr("id % 40 AS day", "1L AS n"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    table = latest_table_version(spark, out)
    rows = table.collect()
    assert sorted((r["day"], r["n"]) for r in rows) == [(d, 5) for d in range(40)]
    assert len({r["task"] for r in rows}) > 1 and len(table.inputFiles()) == 1
