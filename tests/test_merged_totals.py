"""Totals merged from changed cells equal totals worked out anew. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from planwright.operators.conform import build_cube
from planwright.operators.merged_totals import cell_changes, last_refresh, read_totals, refresh_totals
from planwright.session import run_dir
from tests import builders as B
from tests.compare import cell_shuffles

ORG = [("", "Total", "1.0"), ("Total", "A", "1.0"), ("A", "U", "1.0"), ("A", "U", "1.0"), ("A", "V", "1.0"), ("Total", "W", "1.0")]
MEASURES = [("Revenue", "T&M Revenue", "1.0"), ("Rates", "Day Rate Annual", "1.0")]
ABOVE = {"U": ("U", "A", "Total"), "V": ("V", "A", "Total"), "W": ("W", "Total")}


def cell(org, value, project="P", period="2025-01", version="V1", measure="T&M Revenue"):
    return (period, version, project, org, "R", measure, value)


def added_up(rows, above=ABOVE):
    """Totals and numbers of cells, straight from the rows."""
    largest = {}
    for *at, value in rows:
        if value is not None and len(at[0] or "") == 7 and at[5] == "T&M Revenue":
            largest[tuple(at)] = max(float(value), largest.get(tuple(at), float("-inf")))
    totals = {}
    for (period, version, _, org, _, measure), value in largest.items():
        for node in above.get(org, ()):
            total, cells = totals.get((node, version, period, measure), (0.0, 0))
            totals[node, version, period, measure] = (total + value, cells + 1)
    return totals


def found(df):
    return {(r.node, r.version, r.period, r.measure): (r.total, r.cells) for r in df.collect()}


@pytest.fixture()
def refresh(spark):
    place = run_dir(spark, "merged-totals-test")
    measures = B.edges(spark, MEASURES)

    def run(rows, org=ORG, **options):
        totals = found(refresh_totals(build_cube(B.cells(spark, rows)), B.edges(spark, org), measures, place, **options))
        return totals, last_refresh(spark, place)

    run.place = place
    return run


FIRST = [
    cell("U", "10"), cell("U", "12"), cell("U", "5", project="Q"), cell("V", "7"), cell("W", "1", version=None),
    cell("V", "0", project="Q"), cell("U", "500", measure="Day Rate Annual"), cell("U", "99", period="2025"), cell("X", "3"), cell(None, "3"),
    cell("V", None, project="Z"),
]


def test_only_changed_cells_move_the_totals(spark, refresh):
    totals, last = refresh(FIRST)
    assert totals == added_up(FIRST) and totals["Total", "V1", "2025-01", "T&M Revenue"] == (24.0, 4)
    assert (last.refresh, last.since, last.changed_cells) == (0, 0, 7)

    # U's larger number goes, V's cell of P goes, W gets a cell in a new month
    second = [r for r in FIRST if r not in (cell("U", "12"), cell("V", "7"))] + [cell("W", "4", period="2025-02")]
    totals, last = refresh(second)
    assert totals == added_up(second) and last.changed_cells == 3
    stored = spark.read.parquet(f"{refresh.place}/cells/refresh=1").select("org", "period", "old_value", "value").collect()
    assert sorted(map(tuple, stored)) == [("U", "2025-01", 12.0, 10.0), ("V", "2025-01", 7.0, None), ("W", "2025-02", None, 4.0)]

    totals, last = refresh(second)
    assert totals == added_up(second) and last.changed_cells == 0
    # what had gone comes back; nodes without any cell left disappear
    totals, last = refresh([cell("V", "7")])
    assert totals == added_up([cell("V", "7")]) and len(totals) == 3 and (last.refresh, last.since) == (3, 0)
    totals, last = refresh([])
    assert totals == {} and last.changed_cells == 1


def test_a_moved_unit_and_every_so_many_refreshes_start_afresh(refresh):
    refresh(FIRST)
    moved = [("", "Total", "1.0"), ("Total", "A", "1.0"), ("A", "V", "1.0"), ("Total", "W", "1.0"), ("W", "U", "1.0")]
    totals, last = refresh(FIRST, org=moved)
    assert totals == added_up(FIRST, {"U": ("U", "W", "Total"), "V": ("V", "A", "Total")}) and last.since == 1
    totals, last = refresh(FIRST[:3], org=moved, full_every=2)
    assert last.since == 1 and totals["W", "V1", "2025-01", "T&M Revenue"] == (17.0, 2)
    totals, last = refresh(FIRST[:3], org=moved, full_every=2)
    assert last.since == 3 and totals["W", "V1", "2025-01", "T&M Revenue"] == (17.0, 2)


def test_a_stopped_refresh_leaves_no_trace(spark, refresh):
    before, _ = refresh(FIRST)
    for table in ("cells", "totals"):  # files of a second refresh that never finished
        left = spark.read.parquet(f"{refresh.place}/{table}/refresh=0").withColumn("version", F.lit("V9"))
        left.write.parquet(f"{refresh.place}/{table}/refresh=1")
    assert found(read_totals(spark, refresh.place)) == before
    totals, last = refresh(FIRST + [cell("W", "2")])
    assert totals == added_up(FIRST + [cell("W", "2")]) and (last.refresh, last.changed_cells) == (1, 1)


def test_numbers_taken_off_again_leave_no_remainder(refresh):
    small, large = [cell("U", "0.1"), cell("V", "0.2")], [cell("U", "123456789012.7", project=f"P{i}") for i in range(9)]
    refresh(small + large)
    totals, _ = refresh(small)
    assert totals["Total", "V1", "2025-01", "T&M Revenue"] == (0.3, 2)


def test_nothing_stored_is_an_error(spark):
    with pytest.raises(ValueError):
        read_totals(spark, run_dir(spark, "no-totals"))


def test_changed_cells_of_a_month_and_measure_lie_together(spark):
    changes = cell_changes(build_cube(B.cells(spark, FIRST)), None, 8)
    [dealt] = cell_shuffles(changes)
    assert dealt.startswith("hashpartitioning(version#") and "org#" not in dealt
