"""The change log and the comparison of builds, from rows made up for the test."""

import datetime as dt

from tests import golden
from tidewater import jobs
from tidewater.plans import changes
from tidewater.quality.builds import compare_builds

DAYS = [dt.date(2024, 1, d) for d in (4, 5, 6)]
USERS = "_id string, createdAt string, ingest_date date"


def _stage(spark, root, days):
    """The made-up shop in which u1 changes, is exported unchanged and changes back; u9 joins last."""
    tables = golden.tables(spark)
    later = spark.createDataFrame([("u1", None, DAYS[1]), ("u1", None, DAYS[1]), ("u2", "2023-12-01T09:00:00Z", DAYS[1]),
                                   ("u1", "2023-12-01T09:00:00Z", DAYS[2]), ("u9", None, DAYS[2])], USERS)
    tables["users"] = tables["users"].unionByName(later)
    for name in changes.LOGGED_TABLES:
        tables[name].filter(tables[name].ingest_date <= days[-1]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_log_extended_by_day_equals_one_written_at_once(spark, tmp_path):
    first, whole = str(tmp_path / "first"), str(tmp_path / "whole")
    _stage(spark, first, DAYS[:2])
    _stage(spark, whole, DAYS)
    grown, once = str(tmp_path / "grown"), str(tmp_path / "once")
    assert changes.extend_change_log(spark, first, grown) == DAYS[:2]
    assert changes.extend_change_log(spark, whole, grown) == DAYS[2:]
    assert changes.extend_change_log(spark, whole, grown) == []
    assert changes.extend_change_log(spark, whole, once) == DAYS
    logs = [sorted(map(str, changes.read_change_log(spark, t).collect())) for t in (grown, once)]
    assert logs[0] == logs[1]
    users = changes.read_change_log(spark, once).filter("source_table = 'users' AND (record_id IN ('u1', 'u9') OR change = 'changed')")
    at = "2023-12-01T09:00:00Z"
    assert {tuple(r)[1:] for r in users.collect()} == {
        ("u1", DAYS[0], "new", None, None, None), ("u1", DAYS[1], "changed", "createdAt", at, None),
        ("u1", DAYS[2], "changed", "createdAt", None, at), ("u9", DAYS[2], "new", None, None, None)}


def test_builds_differ_by_key_and_column(spark):
    schema = "id string, name string, amount double"
    old = spark.createDataFrame([("a", "x", 1.0), ("b", None, 2.0), ("c", "z", None), ("d", "D", float("nan"))], schema)
    new = spark.createDataFrame([("b", "y", 2.004), ("c", "z", 3.0), ("d", "d", float("nan")), ("e", None, None)], schema)
    found = lambda a, b: {tuple(r)[1:] for r in compare_builds(a, b, "id", "m").collect()}
    assert found(old, new) == {("added", None, 1, "e"), ("removed", None, 1, "a"), ("changed", "name", 2, "b"), ("changed", "amount", 1, "c")}
    assert found(new, old) == {("added", None, 1, "a"), ("removed", None, 1, "e"), ("changed", "name", 2, "b"), ("changed", "amount", 1, "c")}
    assert {r[2] for r in found(new, new)} == {0} and {r[2] for r in found(old.limit(0), old.limit(0))} == {0}


def test_warehouse_build_compared_with_itself(spark, odd_dir):
    rows = jobs.compare_warehouse_builds(spark, odd_dir, previous=jobs.REPORTING_DATE).collect()
    assert len(rows) == 29 and {(r.row_count, r.example_key) for r in rows} == {(0, None)}
