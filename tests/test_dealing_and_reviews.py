"""Worked cases of budget spreading, staffing, consolidation, version storage and reviews. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from planwright.operators import allocation, reviews, totals
from planwright.operators.conform import build_cube
from planwright.operators.wide import wide_pivot
from planwright.session import run_dir
from planwright.streaming import read_node_totals, start_node_totals
from tests import builders as B
from tests.compare import cell_shuffles

# Total > A > (U, V) and Total > W; U also hangs under Other, and one edge is repeated
ORG = [("", "Total", "1.0"), ("Total", "A", "1.0"), ("A", "U", "1.0"), ("A", "U", "1.0"), ("A", "V", "1.0"), ("Total", "W", "-1.0"),
       ("", "Other", "1.0"), ("Other", "U", "1.0")]


def cube_of(spark, rows):
    return build_cube(B.cells(spark, rows))


def cell(period, value, version="V1", project="P", org="U", resource="R", measure="T&M Revenue"):
    return (period, version, project, org, resource, measure, None if value is None else str(value))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_budget_parts_follow_production_and_add_up(spark):
    rows = [
        cell("2025-01", 100, org="A", measure="Budget Revenue"), cell("2025-01", 90, org="A", measure="Budget Revenue"),
        cell("2025-01", -0.05, org="A", measure="Budget Days"), cell("2025-02", 7, org="U", measure="Budget Revenue"),
        cell("2025", 1, org="W", measure="Budget Revenue"), cell("2025-01", 5, org="A", project="1", measure="Budget Revenue"),
        cell("2025-01", 2, org="U", measure="Total Production"), cell("2025-01", 1, org="V", measure="Total Production"),
        cell("2025-03", -9, org="W", measure="Total Production"), cell("2025-04", 3, org="W", measure="Total Production"),
    ]
    found = allocation.spread_budgets(cube_of(spark, rows), B.edges(spark, ORG)).collect()
    parts = {(r.measure, r.entered_org, r.org, r.period): r.share for r in found}
    # 100 is dealt 2 : 1; the odd hundredth goes to the larger cut-off part
    assert parts["Budget Revenue", "A", "U", "2025-01"] == Decimal("66.67") and parts["Budget Revenue", "A", "V", "2025-01"] == Decimal("33.33")
    # no total days at all: equal parts, the odd hundredth to the first unit, all negative
    assert parts["Budget Days", "A", "U", "2025-01"] == Decimal("-0.03") and parts["Budget Days", "A", "V", "2025-01"] == Decimal("-0.02")
    year = {p: share for (_, entered, _, p), share in parts.items() if entered == "W"}
    assert len(year) == 12 and year["2025-04"] == 1 and sum(year.values()) == 1
    assert len(found) == 16  # a leaf unit's month stays as it was entered


def test_idle_people_take_over_open_work_along_one_line(spark):
    rows = [
        cell("2025-07", 20, project="BIG", resource="OVERFLOW", measure="Days Booked"),
        cell("2025-07", 5, project="BIG", resource="TBD1", measure="Days Booked"),
        cell("2025-07", 10, project="SMALL", resource="TBD2", measure="Days Booked"),
        cell("2025-07", 9, project="LEAVE", resource="OVERFLOW", measure="Days Booked"),
        cell("2025-06", 9, project="BIG", resource="OVERFLOW", measure="Days Booked"),
        cell("2025-07", 3, project="OLD", resource="Ann", measure="Days Booked"),
        cell("2025-07", 30, project="OLD", resource="Full", org="V", measure="Days Booked"),
    ]
    people = spark.createDataFrame(
        [("", name, "2020-01-01", "", "U") for name in ("Ann", "Bo", "Full")] + [("", "Gone", "2020-01-01", "2025-06-30", "U")],
        "parent_member string, child_member string, start_date string, end_date string, org_unit string",
    )
    org = spark.createDataFrame([(p, c, "FR") for p, c, _ in ORG], "parent_member string, child_member string, country string")
    holidays = spark.sql("SELECT DATE '2025-07-14' AS holiday_date, 'FR' AS country")
    found = allocation.propose_staffing(
        wide_pivot(cube_of(spark, rows)), people, org, B.versions(spark, [("V1", "2025-06", "", "Production")]), holidays
    )
    # July 2025 has 22 working days; BIG needs 25 and SMALL 10, Bo has 22 and Ann 19
    want = [("Ann", "BIG", 3.0), ("Ann", "SMALL", 10.0), ("Bo", "BIG", 22.0)]
    assert rows_of(found.select("resource", "project", "days")) == want


def test_every_combination_of_nodes_counts_a_row_once(spark):
    rows = [cell("2025-01", 10), cell("2025-02", 5), cell("2025-02", 2, measure="T&M Days Produced"), cell("2025-02", 4, org="W"),
            cell("2025-03", 99, org="A"), cell("2025-03", 99, resource="Unknown"), cell("2026-01", 1, version=None)]
    flat = B.edges(spark, [("", "All", "1.0"), ("All", "R", "1.0"), ("All", "P", "1.0")])
    found = totals.consolidate_axes(wide_pivot(cube_of(spark, rows)), {"org": B.edges(spark, ORG), "project": flat, "resource": flat})
    assert rows_of(found.drop("project_node", "resource_node")) == sorted([
        ("V1", "2025", "Total", 19.0, 2.0, 9.5), ("V1", "2025", "A", 15.0, 2.0, 7.5), ("V1", "2025", "Other", 15.0, 2.0, 7.5),
        (None, "2026", "Total", 1.0, None, None), (None, "2026", "A", 1.0, None, None), (None, "2026", "Other", 1.0, None, None),
    ], key=str)


def test_totals_are_reported_only_beside_leaves_of_theirs(spark):
    rows = [cell("2025-01", 10), cell("2025-01", 10), cell("2025-01", None, org="V"), cell("2025-01", 7, org="A"),
            cell("2025-02", 7, org="A"), cell("2025-01", 3, org="Other", version="V2"), cell("2025-01", 3, org="W", version="V2")]
    nothing = B.edges(spark, [("", "P", "1.0"), ("", "R", "1.0")])
    found = totals.leaf_total_mix(cube_of(spark, rows), {"org": B.edges(spark, ORG), "project": nothing, "resource": nothing})
    assert rows_of(found) == [("org", "V1", "2025-01", "T&M Revenue", "A", 1, 7.0, 3, 20.0)]


def test_the_bridge_leads_from_the_previous_forecast_to_the_current_one(spark):
    def work(version, project, revenue, days):
        return [cell("2025-05", revenue, version, project), *([cell("2025-05", days, version, project, measure="T&M Days Produced")] if days else [])]

    rows = (work("V1", "MORE", 100, 10) + work("V2", "MORE", 180, 15) + work("V2", "NEW", 7, 1) + work("V1", "LOST", 5, 1)
            + work("V1", "FLAT", 20, None) + work("V2", "FLAT", 21, None) + work("V1", "1", 999, 1))
    chain = [("V1", "2025-01", "", "Production"), ("V2", "2025-02", "V1", "Production")]
    found = reviews.revision_bridge(wide_pivot(cube_of(spark, rows)), B.versions(spark, chain), B.edges(spark, ORG)).collect()
    # five more days at 10 a day, then 15 days at 2 more a day
    assert [tuple(r) for r in found] == [("V2", "U", "V1", 125.0, 50.0, 30.0, 7.0, -5.0, 1.0, 208.0)]


def test_assignments_end_where_a_month_is_missing(spark):
    rows = [cell(m, 5, measure="Days Booked") for m in ("2024-12", "2025-01", "2025-04")]
    rows += [cell("2025-05", 1, project="Q", measure="Days Booked"), cell("2025-02", 0, measure="Days Booked"),
             cell("2025-02", 9, project="LEAVE", measure="Days Booked"), cell("2025-01", 2, org="V", measure="Days Booked")]
    found = reviews.assignment_periods(wide_pivot(cube_of(spark, rows)), B.edges(spark, ORG))
    assert rows_of(found) == [("V1", "R", "P", "2024-12", "2025-01", 2, 12.0, 2), ("V1", "R", "P", "2025-04", "2025-04", 1, 5.0, 0),
                              ("V1", "R", "Q", "2025-05", "2025-05", 1, 1.0, None)]


def test_values_far_from_the_team_are_reported(spark):
    values = [cell(f"2025-0{i}", v) for i, v in enumerate([1, 2, 3, 4, 20], 1)]
    level = [cell(f"2025-0{i}", v, org="V") for i, v in enumerate([5, 5, 5, 5, 90], 1)]
    found = reviews.unusual_values(cube_of(spark, values * 3 + level), B.edges(spark, ORG))
    assert [tuple(r) for r in found.collect()] == [("V1", "U", "T&M Revenue", "P", "R", "2025-05", 20.0, -4.0, 10.0)]


def test_node_totals_follow_every_arrival_and_resume(spark):
    place = run_dir(spark, "node-totals-test")
    measures = B.edges(spark, [("Revenue", "T&M Revenue", "1.0"), ("Rates", "Day Rate Annual", "1.0")])
    waves = [
        [cell("2025-01", 10), cell("2025-01", 4, org="V"), cell("2025-01", 500, measure="Day Rate Annual"), cell("2025-01", None, org="W")],
        [cell("2025-01", 12), cell("2025-01", 9), cell("2025", 77), cell("2025-01", 3, version=None), cell("2025-01", 1, org="A")],
        [cell("2025-01", 10)],
    ]
    wanted = [{"U": (10, 1), "V": (4, 1), "A": (14, 2), "Total": (14, 2), "Other": (10, 1)}]
    wanted += [{"U": (12, 1), "V": (4, 1), "A": (16, 2), "Total": (16, 2), "Other": (12, 1)}] * 2
    for wave, want in zip(waves, wanted):
        B.cells(spark, wave).coalesce(1).write.mode("append").parquet(f"{place}/landing")
        start_node_totals(spark, f"{place}/landing", B.edges(spark, ORG), measures, f"{place}/state").awaitTermination()
        found = read_node_totals(spark, f"{place}/state").collect()
        assert {r.node: (r.total, r.cells) for r in found if r.version == "V1"} == want
    assert {r.node: r.total for r in found if r.version is None} == {"U": 3, "A": 3, "Total": 3, "Other": 3}
    # arrivals are logged as they are; repeated cells meet when totals are worked out
    assert spark.read.parquet(f"{place}/state/cells").where("batch = 1").count() == 4


def test_values_of_a_team_meet_in_one_shuffle(spark):
    found = reviews.unusual_values(cube_of(spark, [cell("2025-01", 1)]), B.edges(spark, ORG))
    assert {dealt.split("#")[0] for dealt in cell_shuffles(found)} == {"hashpartitioning(version"}
    assert all("REPARTITION_BY_NUM" in dealt for dealt in cell_shuffles(found))


def test_totals_meet_their_leaf_cells_in_one_shuffle(spark):
    flat = B.edges(spark, [("All", "P", "1.0"), ("All", "R", "1.0")])
    found = totals.leaf_total_mix(cube_of(spark, [cell("2025-01", 1), cell("2025-01", 5, org="A")]), {"org": B.edges(spark, ORG), "project": flat, "resource": flat})
    assert len(cell_shuffles(found)) == 1
    assert [tuple(r) for r in found.collect()] == [("org", "V1", "2025-01", "T&M Revenue", "A", 1, 5.0, 1, 1.0)]


def test_months_of_a_person_meet_in_one_shuffle(spark):
    pivot = wide_pivot(cube_of(spark, [cell("2025-01", 5, measure="Days Booked")]), together=("version", "resource"))
    assert len(cell_shuffles(reviews.assignment_periods(pivot, B.edges(spark, ORG)))) == 1
