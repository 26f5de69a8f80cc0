"""Distributed ranking, quantile sketches and distinct counts against exact answers."""

import random

from pyspark.sql import functions as F

from planwright.operators.ranking import rank_rows, top_rows
from planwright.operators.stats import active_resources, rate_quantiles
from planwright.operators.conform import build_cube
from tests import builders as B


def test_rank_rows_is_a_total_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", float(rnd.randint(0, 50)) if i % 13 else None) for i in range(3000)]
    rows.append((None, 5.0))
    df = spark.createDataFrame(rows, "key string, total double").repartition(7)
    ranked = rank_rows(df, [F.col("total").desc_nulls_last(), F.col("key").asc_nulls_last()]).collect()
    got = sorted((r["rank"], r["key"], r["total"]) for r in ranked)

    def order(r):
        key, total = r
        return (total is None, -(total or 0), key is None, key or "")

    want = [(i + 1, k, t) for i, (k, t) in enumerate(sorted(rows, key=order))]
    assert got == want


def test_top_rows(spark):
    df = spark.createDataFrame([(f"c{i}", float(i % 5)) for i in range(40)] + [(None, 4.0)], "name string, v double")
    out = top_rows(df, [F.col("v").desc(), F.col("name").asc_nulls_last()], 3).collect()
    assert [(r["name"], r["rank"]) for r in out] == [("c14", 1), ("c19", 2), ("c24", 3)]


def test_quantiles_within_one_percent_of_rank(spark):
    rnd = random.Random(3)
    values = [float(rnd.randint(300, 1500)) for _ in range(5000)]
    rows = [("2025-01", "V", "P", "O", f"R{i % 50}", "Day Rate Annual", str(v)) for i, v in enumerate(values)]
    cube = build_cube(B.cells(spark, rows))
    people = spark.createDataFrame([("Staff", f"R{i}", "Consultant" if i % 2 else "Manager") for i in range(50)],
                                   "parent_member string, child_member string, job_title string")
    out = {r["job_title"]: r for r in rate_quantiles(cube, people).collect()}
    for title, parity in (("Consultant", 1), ("Manager", 0)):
        mine = sorted(v for i, v in enumerate(values) if (i % 50) % 2 == parity)
        n = len(mine)
        assert out[title]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = mine[max(0, int((q - 0.01) * n))], mine[min(n - 1, int((q + 0.01) * n))]
            assert lo <= out[title][col] <= hi


def test_active_resources_exact(spark):
    rows = [("2025-01", "V", "P", "O", f"R{i % 120}", "T&M Days Produced", "1") for i in range(1000)]
    rows += [("2025-02", "V", "P", "O", "R1", "T&M Days Produced", "0"), ("2025-02", "V", "P", "O", None,
             "T&M Days Produced", "3"), ("2025-03", "V", "P", "O2", "R5", "T&M Days Produced", "2")]
    out = {(r["org"], r["year"]): r["active"] for r in active_resources(build_cube(B.cells(spark, rows))).collect()}
    assert out == {("O", "2025"): 120, ("O2", "2025"): 1}
