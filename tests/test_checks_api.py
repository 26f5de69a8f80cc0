"""Small public checks: not-null and accepted values, the additivity guard, cluster settings."""

import pytest

from planwright.operators import hierarchy
from planwright.operators.conform import build_cube
from planwright.operators.quality import (
    check_accepted_values, check_not_null, classify_raw_cells, duplicate_cells, repair_cells, rows_of_repeated_keys,
    stored_total_drift,
)
from planwright.session import cluster_settings
from tests import builders as B


def test_not_null_and_accepted_values(spark):
    df = spark.createDataFrame([("a", "C"), (None, "N"), ("b", "X"), ("c", None)], "child string, type string")
    nn = {r["column"]: r["failures"] for r in check_not_null(df, "dim", ["child", "type"]).collect()}
    assert nn == {"child": 1, "type": 1}
    av = check_accepted_values(df, "dim", "type", ["C", "N"]).collect()
    assert [(r["model"], r["column"], r["test"], r["failures"]) for r in av] == [("dim", "type", "accepted_values", 1)]


def test_rates_are_never_consolidated(spark):
    edges = B.edges(spark, [("", "ALL", "1.0"), ("ALL", "x", "1.0")])
    cells = build_cube(B.cells(spark, [("2025-01", "V", "P", "x", "R", "Day Rate Annual", "500")]))
    with pytest.raises(ValueError):
        hierarchy.consolidate(cells, edges, "org", ["version"], non_additive=("Day Rate Annual",))
    out = hierarchy.consolidate(cells, edges, "org", ["version"]).collect()
    assert [(r["node"], r["value"]) for r in out] == [("ALL", 500.0)]


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 2**30, 10)
    large = cluster_settings(100 * 2**40, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 160
    assert int(large["spark.sql.shuffle.partitions"]) == 1000 * 8 * 2
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


AXES = ("period", "version", "project", "org", "resource")


def _large_joins(spark, build):
    """Rows of a result, and how many of its joins sort and shuffle when no table counts as small enough to send around."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = build()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return sorted(map(tuple, found.collect()), key=str), plan.count("SortMergeJoin")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_cells_are_found_without_shuffling_all_cells(spark):
    # made up for the test: 200 single cells, one exact repeat, one conflict beside a missing value
    rows = [("2025-01", "V", f"P{i}", "x", "R", "Revenue", "5") for i in range(200)]
    rows += [rows[3], ("2025-01", None, "P", "x", "R", "Revenue", "7"), ("2025-01", None, "P", "x", "R", "Revenue", None)]
    cells = B.cells(spark, rows)
    found, joins = _large_joins(spark, lambda: rows_of_repeated_keys(cells, cells.columns[:6]))
    assert found == sorted([rows[3], rows[3], *rows[-2:]], key=str) and joins == 0
    kinds = {(r["booking_code"], r["rows"], r["kind"]) for r in duplicate_cells(cells).collect()}
    assert kinds == {("P3", 2, "exact"), ("P", 2, "conflicting")}


def test_single_cells_are_checked_and_mended_without_a_shuffle(spark):
    # made up for the test
    dims = {axis: B.edges(spark, [("", member, "1.0")]) for axis, member in zip(AXES, ("2025-01", "V", "P", "x", "R"))}
    dims["measure"] = B.edges(spark, [("", "Revenue", "1.0"), ("", "Days", "1.0")])
    cell = ("2025-01", "V", "P", "x", "R")
    cells = B.cells(spark, [(*cell, "Revenue", "5"), (*cell, "Revenue", "5"), (*cell, "Days", "1"), (*cell, "Days", "2"), (*cell, " days", "3")])
    found, joins = _large_joins(spark, lambda: classify_raw_cells(cells, dims))
    reasons = [(row[5], row[7]) for row in found]
    assert sorted(reasons, key=str) == sorted(
        [("Revenue", None), ("Revenue", "repeated_row"), ("Days", "conflicting_cell"), ("Days", "conflicting_cell"), (" days", "unknown_member")], key=str)
    assert joins == 2  # those among the repeated cells alone
    found, joins = _large_joins(spark, lambda: repair_cells(cells, dims))
    assert [row[7:] for row in found] == [("Days", 3.0, "label", True)] and joins == 1


def test_stored_totals_meet_their_months_in_one_shuffle(spark):
    rows = [(p, "V", "P", "x", "R", "T&M Revenue", v) for p, v in (("2025-01", "1"), ("2025-01", "2"), ("2025-02", "3"), ("2025", "9"))]
    drift = stored_total_drift(build_cube(B.cells(spark, rows)), ())
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [(r.period, r.stored, r.computed, r.months) for r in drift.collect()] == [("2025", 9.0, 5.0, 2)]
