"""Worked cases of the planning rules on small made-up versions, projects and people."""

import pytest

from planwright.operators import planning
from planwright.operators.conform import build_cube
from planwright.operators.wide import build_wide_cube, wide_pivot
from tests import builders as B

CHAIN = [("V05", "2025-05", "", "Production"), ("V06", "2025-06", "V05", "Production"),
         ("V07", "2025-07", "V06", "Production"), ("S06", "2025-06", "V05", "Simulation")]


def cube_of(spark, rows):
    return build_cube(B.cells(spark, rows))


def test_fixed_past_keeps_the_value_of_the_month_s_own_version(spark):
    rows = [("2025-05", v, "P", "O", "R", "Fixed Revenue (Cumulative)", x)
            for v, x in [("V05", "100"), ("V06", "110"), ("V07", "120")]]
    out = planning.fixed_past(cube_of(spark, rows), B.versions(spark, CHAIN)).collect()
    got = {r["version"]: (r["source_version"], r["value"]) for r in out}
    assert got == {"V06": ("V05", 100.0), "V07": ("V05", 100.0)}


def test_fixed_past_falls_back_to_oldest_version(spark):
    rows = [("2025-01", v, "P", "O", "R", "Fixed Revenue (Cumulative)", x)
            for v, x in [("V05", "7"), ("V07", "9")]]
    out = planning.fixed_past(cube_of(spark, rows), B.versions(spark, CHAIN)).collect()
    got = {r["version"]: (r["source_version"], r["value"]) for r in out}
    # no version has January as current or future: the walk ends at the oldest, V05
    assert got["V07"] == ("V05", 7.0)
    assert got["V05"] == (None, None)


def test_fixed_current_differences_cumulatives(spark):
    rows = [("2025-05", "V06", "P", "O", "R", "Fixed Revenue (Cumulative)", "300"),
            ("2025-06", "V06", "P", "O", "R", "Fixed Revenue (Cumulative)", "420"),
            ("2025-06", "V07", "Q", "O", "R", "Fixed Revenue (Cumulative)", "50")]
    out = planning.fixed_current(cube_of(spark, rows), B.versions(spark, CHAIN)).collect()
    got = {(r["version"], r["project"], r["period"]): r["value"] for r in out}
    assert got == {("V06", "P", "2025-06"): 120.0, ("V07", "Q", "2025-07"): -50.0}


def test_fixed_future_prefers_remaining_budget(spark):
    rows = [("2025-08", "V06", "P", "O", "R", "Fixed Revenue Remaining", "30"),
            ("2025-08", "V06", "P", "O", "R", "Consumed Days Value", "99"),
            ("2025-09", "V06", "P", "O", "R", "Consumed Days Value", "40"),
            ("2025-05", "V06", "P", "O", "R", "Consumed Days Value", "1")]
    out = planning.fixed_future(cube_of(spark, rows), B.versions(spark, CHAIN)).collect()
    assert {r["period"]: r["value"] for r in out} == {"2025-08": 30.0, "2025-09": 40.0}


def test_allocation_splits_among_running_children(spark):
    projects = B.projects(spark, [
        ("CL", "PAR", "Fixed price", "1", ""), ("PAR", "C1", "Fixed price", "1", "2025-05-31"),
        ("PAR", "C2", "Fixed price", "1", "2025-12-31"), ("PAR", "C3", "Fixed price", "1", ""),
        ("CL", "LONE", "Fixed price", "1", ""), ("LONE", "D1", "Fixed price", "1", "2024-01-31"),
    ])
    rows = [("2025-07", "V06", "PAR", "O", "R", "Fixed Revenue Remaining", "90"),
            ("2025-07", "V06", "LONE", "O", "R", "Fixed Revenue Remaining", "10")]
    out = planning.allocate_to_children(cube_of(spark, rows), projects, B.versions(spark, CHAIN)).collect()
    got = {(r["parent_project"], r["project"]): r["value"] for r in out}
    assert got == {("PAR", "C2"): 45.0, ("PAR", "C3"): 45.0, ("LONE", "LONE"): 10.0}


def _monthly_ten(spark, version="V06"):
    rows = [(f"2025-{m:02d}", version, "P", "O", "R", "T&M Revenue", "10") for m in range(1, 13)]
    rows += [(f"2024-{m:02d}", version, "P", "O", "R", "T&M Revenue", "10") for m in range(1, 13)]
    return wide_pivot(cube_of(spark, rows))


def test_year_views_of_ten_a_month(spark):
    pivot = _monthly_ten(spark)
    vdim = B.versions(spark, CHAIN)
    ytd = {r["period"]: r["ytd"] for r in planning.ytd_in_version_year(pivot, vdim).collect()}
    assert ytd["2025-06"] == 60 and ytd["2024-06"] == 0
    ytg = {r["period"]: r["year_to_go"] for r in planning.year_to_go(pivot).collect()}
    assert ytg["2025-06"] == 60 and ytg["2025-11"] == 10 and ytg["2025-12"] is None
    fc = planning.annual_forecast(pivot, vdim).collect()
    assert [(r["ytd"], r["ytg"], r["forecast"], r["year"]) for r in fc] == [(60.0, 60.0, 120.0, "2025")]


def test_december_rate_fallback(spark):
    rows = [("2025-03", "V06", "P", "O", "R", "Day Rate Annual", "400"),
            ("2025-12", "V06", "P", "O", "R", "Day Rate Annual", "500"),
            ("2025-04", "V06", "P", "O", "R", "Day Rate Monthly", "450"),
            ("2025-04", "V06", "P", "O", "R", "Buy Rate Annual", "300")]
    out = {r["period"]: (r["rate"], r["buy_rate"]) for r in
           planning.day_rate_december(wide_pivot(cube_of(spark, rows))).collect()}
    assert out == {"2025-03": (500.0, None), "2025-12": (500.0, None), "2025-04": (450.0, None)}


@pytest.fixture(scope="module")
def overflow_inputs(spark):
    rows = [("2025-03", "V06", "PF", "O", "R1", "Total Days", "18"),
            ("2025-03", "V06", "PF", "O", "R2", "Total Days", "12"),
            ("2025-03", "V06", "PF", "O", "R1", "Total Production", "15000"),
            ("2025-03", "V06", "PF", "O", "R1", "Days Booked", "12"),
            ("2025-03", "V06", "PF", "O", "R2", "Days Booked", "10"),
            ("2025-03", "V06", "PF", "O", "OVERFLOW", "Days Booked", "8"),
            ("2025-03", "V06", "PF", "O", "OVERFLOW", "Day Rate Annual", "500"),
            ("2025-03", "V06", "PF", "O", "R1", "Day Rate Annual", "500"),
            ("2025-03", "V06", "PF", "O", "R2", "Day Rate Annual", "500"),
            ("2025-03", "V06", "PT", "O", "R1", "Total Days", "99")]
    cube = cube_of(spark, rows)
    projects = B.projects(spark, [("ALL", "PF", "Fixed price", "1", ""), ("ALL", "PT", "T&M", "1", "")])
    wide = build_wide_cube(cube, projects, B.versions(spark, CHAIN), B.months(spark, {"2025-03": 21}))
    return cube, wide, projects


def test_overflow_days(spark, overflow_inputs):
    cube, _, projects = overflow_inputs
    out = planning.overflow_days(cube, projects).collect()
    assert [(r["project"], r["produced"], r["booked"], r["overflow_days"]) for r in out] == [("PF", 30.0, 22.0, 8.0)]


def test_overflow_production_balances(spark, overflow_inputs):
    cube, wide, projects = overflow_inputs
    prod = planning.overflow_production(cube, wide, projects)
    row = prod.collect()[0]
    assert (row["total"], row["named"], row["overflow_production"]) == (15000.0, 11000.0, 4000.0)
    rec = planning.overflow_reconciliation(prod).collect()[0]
    assert rec["balanced"] and rec["stored_overflow"] is None


def test_production_potential(spark):
    used = spark.createDataFrame([("V06", "R1", "2025-03", 0.0, 15.0, 15.0), ("V06", "R2", "2025-03", 0.0, 22.0, 22.0),
                                  ("V06", "R3", "2025-03", 0.0, 1.0, 1.0)],
                                 "version string, resource string, period string, absences double, worked double, "
                                 "days_and_absences double")
    present = spark.createDataFrame([("R1", "2025-03", 1.0), ("R2", "2025-03", 1.0), ("R3", "2025-03", 1.0)],
                                    "resource string, period string, presence double")
    people = spark.createDataFrame([("Staff", "R1", "Consultant"), ("Staff", "R2", "Consultant"),
                                    ("Staff", "R3", "Apprentice")],
                                   "parent_member string, child_member string, job_title string")
    rates = spark.createDataFrame([("Consultant", "EUR", 500.0), ("Consultant", "GBP", 400.0)],
                                  "job_title string, currency string, day_rate double")
    out = planning.production_potential(used, present, B.months(spark, {"2025-03": 20}), people, rates)
    got = {r["resource"]: r["potential"] for r in out.collect()}
    assert got == {"R1": 2500.0, "R2": 0.0, "R3": None}


def test_presence_spans_and_fallback(spark):
    people = spark.createDataFrame(
        [("Staff", "R1", "2025-03-15", "2025-04-02"), ("Staff", "R1", "2025-03-15", "2025-04-02"),
         ("Staff", "R2", "2030-12-01", "")],
        "parent_member string, child_member string, start_date string, end_date string")
    stored = cube_of(spark, [("2025-06", "V06", "P", "O", "R1", "Presence", "0.5")])
    spec = planning.DEFAULT_SPEC
    out = planning.presence(stored, people, "V06", spec)
    got = {(r["resource"], r["period"]): r["presence"] for r in out.collect()}
    assert got[("R1", "2025-02")] == 0 and got[("R1", "2025-03")] == 1 and got[("R1", "2025-04")] == 1
    assert got[("R1", "2025-06")] == 0.5 and got[("R2", "2030-12")] == 1
    assert len(got) == 2 * 132


def test_total_production_matches_keys_with_nulls(spark):
    wide = spark.createDataFrame([("V", None, "O", "R", "2025-01", 5.0), ("V", None, "O", "R", "2025-01", 1.0)],
                                 "version string, project string, org string, resource string, period string, "
                                 "t_m_revenue double")
    fixed = spark.createDataFrame([("V", None, "O", "R", "2025-01", "past", 3.0), ("V", "P", "O", "R", "2025-02", "future", 2.0)],
                                  "version string, project string, org string, resource string, period string, "
                                  "rule string, value double")
    got = {(r["project"], r["period"]): (r["tm"], r["fixed"], r["total"])
           for r in planning.total_production(wide, fixed).collect()}
    assert got == {(None, "2025-01"): (6.0, 3.0, 9.0), ("P", "2025-02"): (None, 2.0, 2.0)}


def test_team_utilization_counts_capacity_once(spark):
    rows = spark.createDataFrame(
        [("V", "O", "2025", "R1", "2025-01", p, 5.0, 20.0) for p in ("P1", "P2", "P3")],
        "version string, org string, year string, resource string, period string, project string, "
        "adjusted_days double, working_days double")
    r = planning.team_utilization(rows).collect()[0]
    assert (r["used"], r["capacity"], r["utilization"]) == (15.0, 20.0, 0.75)


def test_team_day_rate_is_not_a_mean_of_rates(spark):
    rows = spark.createDataFrame([("V", "O", "2025", 1000.0, 1.0), ("V", "O", "2025", 100.0, 9.0)],
                                 "version string, org string, year string, t_m_revenue double, t_m_days_produced double")
    r = planning.team_day_rate(rows).collect()[0]
    assert r["day_rate"] == pytest.approx(110.0)


def test_version_chain_from_codes(spark):
    cells = B.cells(spark, [("2025-01", v, "P", "O", "R", "T&M Revenue", "1") for v in
                            ["FC_2025_05", "FC_2025_06", "FC_2025_06_SIM_01", "FC_2025_07", "BAD", None]])
    got = {r["version"]: (r["kind"], r["previous_version"], r["next_version"])
           for r in planning.version_chain(cells).collect()}
    assert got == {
        "FC_2025_05": ("Production", None, "FC_2025_06"),
        "FC_2025_06": ("Production", "FC_2025_05", "FC_2025_07"),
        "FC_2025_06_SIM_01": ("Simulation", "FC_2025_05", None),
        "FC_2025_07": ("Production", "FC_2025_06", None),
    }


def test_version_ancestors_walk_the_chain(spark):
    pairs = {(r["version"], r["ancestor"]): r["depth"] for r in
             planning.version_ancestors(B.versions(spark, CHAIN)).collect()}
    assert pairs == {("V06", "V05"): 1, ("V07", "V06"): 1, ("V07", "V05"): 2, ("S06", "V05"): 1}


def test_edges_that_disagree_on_the_month_leave_one_row_per_cell(spark):
    rows = [("2025-05", v, "P", "O", "R", "Fixed Revenue (Cumulative)", x)
            for v, x in [("V05", "100"), ("V06", "110"), ("V07", "120")]]
    edges = [*CHAIN, ("V07", "2025-06", "V05", "Production"), ("V06", None, None, "Production")]
    for rule, count in ((planning.fixed_past, 2), (planning.fixed_price_production, 4)):
        out = rule(cube_of(spark, rows), B.versions(spark, [(v, m or "", p, t) for v, m, p, t in edges])).collect()
        assert len(out) == count
        # of V07's months the greatest counts, and of its predecessors V06
        assert {r["value"] for r in out if r["version"] == "V07" and r["period"] == "2025-05"} == {100.0}


def test_a_version_code_ends_where_it_ends(spark):
    codes = ["FC_2025_06", "FC_2025_06\n", "FC_2025_06_SIM_01", "FC_2025_06_SIM_01\n", " FC_2025_06"]
    rows = [("2025-05", code, "P", "O", "R", "T&M Revenue", "1") for code in codes]
    found = planning.version_chain(B.cells(spark, rows)).collect()
    assert {r["version"] for r in found} == {"FC_2025_06", "FC_2025_06_SIM_01"}
