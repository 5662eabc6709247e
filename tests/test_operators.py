"""Operators against brute-force versions on small random inputs."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.graph import connected_components
from tidewater.operators.intervals import coverage_deltas, daily_coverage, date_spine
from tidewater.operators.ranking import global_ntile
from tidewater.operators.sketches import heavy_hitters
from tidewater.operators.versions import latest_version


def test_latest_version_matches_window(spark, odd_dir):
    subs = spark.read.parquet(f"{odd_dir}/subscriptions.parquet")
    w = Window.partitionBy("_id").orderBy(F.col("ingest_date").desc())
    brute = subs.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    got = latest_version(subs)
    assert got.count() == brute.count() == subs.select("_id").distinct().count()
    assert got.exceptAll(brute).count() == 0


def test_daily_coverage_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(300):
        start = None if rng.random() < 0.05 else base + dt.timedelta(rng.randint(0, 60))
        end = None if rng.random() < 0.4 else base + dt.timedelta(rng.randint(0, 70))
        rows.append((f"s{i}", start, end))
    iv = spark.createDataFrame(rows, "id string, start_date date, end_date date")
    first, last = base, base + dt.timedelta(65)
    cal = date_spine(spark, F.lit(first), F.lit(last))
    got = {r["date"]: (r["covering"], r["starting"], r["ends"] or 0)
           for r in daily_coverage(cal, coverage_deltas(iv), "date").collect()}
    for k in range(66):
        d = first + dt.timedelta(k)
        cover = [s for _, s, e in rows if s is not None and s <= d and (e is None or d < e)]
        starting = sum(1 for _, s, e in rows if s == d and (e is None or e > s))
        ending = sum(1 for _, s, e in rows if s is not None and e == d and e > s)
        assert got[d] == (len(cover), starting, ending), d


def test_global_ntile_matches_sql_ntile(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", rng.randint(0, 20)) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    got = {r["id"]: r["q"] for r in global_ntile(df, [F.col("v").desc(), F.col("id")], 5, "q").collect()}
    spark.createDataFrame(rows, "id string, v int").createOrReplaceTempView("ntile_input")
    expected = {r[0]: r[1] for r in spark.sql(
        "SELECT id, ntile(5) OVER (ORDER BY v DESC, id) FROM ntile_input").collect()}
    assert got == expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"u{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(20, 45)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a, b in edges:
        if a != b:
            for n in (a, b):
                groups.setdefault(find(n), set()).add(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == expected


def test_heavy_hitters_bounds(spark):
    rng = random.Random(2)
    values = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"k{rng.randint(0, 5000)}" for _ in range(6755)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "u string").repartition(6)
    n = len(values)
    truth = Counter(values)
    got = {r["value"]: r["estimate"] for r in heavy_hitters(df, "u", 0.01, 0.001).collect()}
    assert {"hot", "warm"} <= set(got)
    assert all(truth[v] >= 0.009 * n for v in got)
    assert all(abs(got[v] - truth[v]) <= 0.001 * n for v in got)
