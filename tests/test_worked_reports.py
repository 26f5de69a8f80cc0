"""Slices, totals, checks and reports over one small forecast, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from planwright.operators import forecasting, hierarchy, planning
from planwright.operators.conform import build_cube
from planwright.operators.wide import PROJECT_ATTRS, VERSION_ATTRS, wide_pivot
from planwright.plans import jobs
from planwright.session import run_dir
from planwright.sources import read_table
from planwright.spec import DIMENSION_TABLES
from tests import builders as B

REVENUE = "T&M Revenue"
NOW, BEFORE, TRIAL = "FC_2025_06", "FC_2025_05", "FC_2025_06_SIM_01"
CELLS = [
    ("2025-01", NOW, "P1", "Unit A", "R1", REVENUE, "100"),
    ("2025-02", NOW, "P1", "Unit A", "R1", REVENUE, "50"),
    ("2025-02", NOW, "P1", "Unit A", "R1", REVENUE, "50"),  # exported twice
    ("2025-01", NOW, "P1", "Unit B", "R2", REVENUE, "30"),
    ("2025-07", NOW, "P1", "Unit A", "R1", REVENUE, "7"),
    ("2025", NOW, "P1", "Unit A", "R1", REVENUE, "999"),
    ("2025-01_YTD", NOW, "P1", "Unit A", "R1", REVENUE, "101"),
    ("2025-01", NOW, "P1", "Brightfold Consulting", "R1", REVENUE, "130"),
    ("2025-01", NOW, "P1", "Unit A", "OVERFLOW", REVENUE, "5"),
    ("2025-01", BEFORE, "P1", "Unit A", "R1", REVENUE, "80"),
    ("2025-03", BEFORE, "P1", "Unit A", "R1", REVENUE, "20"),
    ("2025-01", TRIAL, "P1", "Unit A", "R1", REVENUE, "1"),
    ("2025-01", NOW, "P2", "Unit A", "R2", "Days Booked", "4"),
    ("2025-01", NOW, "LEAVE", "Unit A", "R1", "Absence Days", "3"),
    ("2025-01", NOW, "P1", "Unit A", "R1", "Margin T&M", "40"),
    ("2025-01", NOW, "P1", "Unit A", "R1", "t&m revenue ", "12,50"),
    ("~", NOW, "P1", "Unit A", "R1", REVENUE, "8"),
]
MEMBERS = {
    "period": [("2025", f"2025-{m:02}", {"working_days": 20.0}) for m in range(1, 13)] + [("", "2025", {}), ("2025-01_YTD", "2025-01", {"working_days": 20.0})],
    "version": [
        ("Production", BEFORE, {"current_month": "2025-05", "previous_version": "", "version_type": "Production"}),
        ("Production", NOW, {"current_month": "2025-06", "previous_version": BEFORE, "version_type": "Production"}),
        ("Simulation", TRIAL, {"current_month": "2025-06", "previous_version": BEFORE, "version_type": "Simulation"}),
    ],
    "org": [
        ("", "Group Total", {}), ("Group Total", "Brightfold Consulting", {}), ("Brightfold Consulting", "Unit A", {}),
        ("Brightfold Consulting", "Unit B", {}), ("", "Management View", {}), ("Management View", "Unit A", {}),
    ],
    "measure": [("Revenue", REVENUE, {}), ("Days", "Days Booked", {}), ("Days", "Absence Days", {}), ("Margin", "Margin T&M", {}), ("Days", "Days Sold", {})],
    "project": [
        ("", "1", {}), ("CL1", "P1", {"client_name": "Acme", "billing_mode": "T&M", "name": "Desk", "is_active": "1"}),
        ("CL1", "P2", {"client_name": "Acme", "billing_mode": "Fixed price", "name": "Site", "is_active": "1"}),
        ("BU", "P2", {"client_name": "Acme", "billing_mode": "Fixed price", "name": "Site ", "is_active": "0"}),
        ("CL1", "P3", {"client_name": "Acme", "billing_mode": "Fixed price", "name": "Old", "is_active": "0"}), ("Internal", "LEAVE", {}),
    ],
    "resource": [
        ("Staff", name, {"full_name": full, "start_date": "2020-01-01", "org_unit": "Unit A", "job_title": title})
        for name, full, title in (("R1", "Ann", "Consultant"), ("R2", "Bo", "Apprentice"))
    ],
}


@pytest.fixture(scope="module")
def extract(spark, small_dir):
    """A folder of extracts with the columns of real ones; attributes not named above are empty."""
    folder = run_dir(spark, "worked-extract")
    B.cells(spark, CELLS).write.parquet(f"{folder}/cube_cells.parquet")
    for dim, table in DIMENSION_TABLES.items():
        schema = read_table(spark, small_dir, table).schema
        empty = {f.name: "" if f.dataType.simpleString() == "string" else None for f in schema}
        rows = [{**empty, "parent_member": p, "child_member": c, "edge_weight": "1.0", **more} for p, c, more in MEMBERS[dim]]
        spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")
    spark.sql("SELECT 'Consultant' AS job_title, 'EUR' AS currency, 500D AS day_rate").write.parquet(f"{folder}/title_rates.parquet")
    return folder


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_slices(spark, extract):
    assert sorted(r.value_num for r in jobs.slice_cube(spark, extract).collect()) == [5, 30, 50, 50, 100, 130]
    assert [r.value_num for r in jobs.read_stored_total(spark, extract).collect()] == [999]
    assert [r.value_num for r in jobs.read_stored_total(spark, extract, period="2025-01_YTD").collect()] == [101]
    kept = jobs.exclude_members(spark, extract)
    assert kept.count() == 14 and kept.where("org = 'Brightfold Consulting' OR resource = 'OVERFLOW'").count() == 0
    assert rows_of(jobs.members_where(spark, extract)) == [("P2",)]
    assert jobs.scenario_filter(spark, extract).count() == 15
    assert [r.version for r in jobs.scenario_filter(spark, extract, "Simulation").collect()] == [TRIAL]
    assert rows_of(jobs.current_version(spark, extract)) == [(NOW, "2025-06")]
    assert rows_of(jobs.current_version(spark, extract, dt.date(2025, 5, 31))) == [(BEFORE, "2025-05")]
    assert jobs.current_version(spark, extract, dt.date(2025, 4, 30)).count() == 0


def test_totals(spark, extract):
    assert rows_of(jobs.total_by_label(spark, extract)) == [("Ann", 330.0), ("Bo", 30.0)]
    assert rows_of(jobs.total_by_attribute(spark, extract)) == [("Site ", 4.0), ("Site", 4.0)]
    assert rows_of(jobs.total_by_axis(spark, extract)) == [("Brightfold Consulting", 130.0, 1), ("Unit A", 205.0, 4), ("Unit B", 30.0, 1)]
    assert jobs.subtree_cells(spark, extract).count() == 15
    assert jobs.subtree_total(spark, extract).first().total == 242
    assert jobs.subtree_total(spark, extract, root="Unit B").first().total == 30
    assert rows_of(jobs.unit_ytd_production(spark, extract)) == [
        ("Brightfold Consulting", False, 235.0), ("Group Total", False, 235.0), ("Management View", False, 205.0),
        ("Unit A", True, 205.0), ("Unit B", True, 30.0)]
    year = jobs.annual_total(spark, extract).where(f"version = '{NOW}' AND project = 'P1' AND org = 'Unit A' AND resource = 'R1'")
    assert rows_of(year, "year", "t_m_revenue", "working_days", "months") == [("2025", 157.0, 60.0, 3)]
    month = jobs.cumulative_alias(spark, extract).where(f"version = '{NOW}' AND org = 'Unit A' AND resource = 'R1'")
    assert rows_of(month, "period", "value", "cumulative") == [("2025-01", 100.0, 101.0), ("2025-02", 50.0, None), ("2025-07", 7.0, None)]


def test_versions_side_by_side(spark, extract):
    found = jobs.compare_versions(spark, extract)
    assert rows_of(found.where(f"version = '{NOW}' AND org = 'Unit A' AND resource = 'R1'"), "period", "project", "value", "previous_value", "revision") == [
        ("2025-01", "LEAVE", None, None, 0.0), ("2025-01", "P1", 100.0, 80.0, 20.0), ("2025-02", "P1", 50.0, None, 50.0),
        ("2025-03", "P1", None, 20.0, -20.0), ("2025-07", "P1", 7.0, None, 7.0)]
    assert rows_of(found.where(f"version = '{TRIAL}'"), "period", "revision") == [("2025-01", -79.0), ("2025-03", -20.0)]
    assert found.where(f"version = '{BEFORE}'").count() == 0
    moves = {r.client_name: tuple(r)[1:] for r in jobs.forecast_revision_report(spark, extract).collect()}
    assert moves["Acme"] == (322.0, 100.0, 222.0)
    assert rows_of(jobs.annual_forecast_by_unit(spark, extract).where(f"version = '{NOW}'"), "org", "ytd", "ytg", "forecast") == [
        ("Brightfold Consulting", 130.0, 0.0, 130.0), ("Unit A", 155.0, 7.0, 162.0), ("Unit B", 30.0, 0.0, 30.0)]
    assert tuple(jobs.client_margin_ranking(spark, extract).orderBy("rank").first()) == ("Acme", 40.0, 1)


def test_idle_capacity_is_valued_per_unit(spark, extract):
    # Ann was away 3 of 20 days at 500 a day; Bo's title has no rate
    assert rows_of(jobs.capacity_bench_report(spark, extract)) == [("Unit A", "2025-01", 8500.0, 1)]


def test_checks(spark, extract):
    rates = {r.measure: tuple(r)[1:] for r in jobs.check_parse_rate(spark, extract).collect()}
    assert rates["t&m revenue "] == (1, 0, 1, 0, 0.0) and rates[REVENUE] == (13, 0, 0, 0, 1.0)
    assert rows_of(jobs.check_additivity(spark, extract)) == [(NOW, "P1", "Unit A", "R1", REVENUE, 3, "month,year,ytd")]
    assert rows_of(jobs.check_join_fanout(spark, extract)) == [("project", "P2", 2)]
    assert {r.value_num for r in jobs.extract_base_cells(spark, extract).collect()} == {100, 50, 30, 7, 80, 20, 1, 4, 3, 40}
    covered = {r.measure: (r.present, r.cells) for r in jobs.measure_coverage(spark, extract).collect()}
    assert covered[REVENUE] == (True, 13) and covered["Days Sold"] == (False, 0) and len(covered) == 5
    assert rows_of(jobs.orphan_members(spark, extract)) == sorted([
        ("period_code", "2025-01_YTD", 1), ("period_code", "~", 1), ("resource_code", "OVERFLOW", 1), ("measure_label", "t&m revenue ", 1)], key=str)
    assert rows_of(jobs.duplicate_cells(spark, extract)) == [("2025-02", NOW, "P1", "Unit A", "R1", REVENUE, 2, 1, "exact", 50.0)]
    assert rows_of(jobs.check_leaf_total_mix(spark, extract)) == [
        ("org", NOW, "2025-01", REVENUE, "Brightfold Consulting", 1, 130.0, 3, 135.0)]


def test_fixed_price_output_joins_past_current_and_future(spark):
    chain = [("V05", "2025-05", "", "Production"), ("V06", "2025-06", "V05", "Production"), ("S06", "2025-06", "V05", "Simulation")]
    total, left = "Fixed Revenue (Cumulative)", "Fixed Revenue Remaining"
    rows = [("2025-05", "V05", "P", "O", "R", total, "35"), ("2025-05", "V06", "P", "O", "R", total, "40"), ("2025-06", "V06", "P", "O", "R", total, "70"),
            ("2025-07", "V06", "P", "O", "R", left, "9"), ("2025-07", "S06", "P", "O", "R", left, "9")]
    found = planning.fixed_price_production(build_cube(B.cells(spark, rows)), B.versions(spark, chain))
    assert rows_of(found, "version", "period", "rule", "value") == [
        ("V05", "2025-05", "current", 35.0), ("V06", "2025-05", "past", 35.0), ("V06", "2025-06", "current", 30.0), ("V06", "2025-07", "future", 9.0)]


def test_running_output_absences_and_valued_days(spark):
    names = "version project org resource period year billing_mode theoretical_production absence_days adjusted_days days_sold day_rate days_bought buy_day_rate t_m_revenue"
    rows = [
        ("V", "P", "O", "R", "2024-12", "2024", "Fixed price", 5.0, None, None, 2.0, 10.0, 3.0, 4.0, 100.0),
        ("V", "P", "O", "R", "2025-01", "2025", "Fixed price", 1.0, None, None, 2.0, None, None, 4.0, None),
        ("V", "P", "O", "R", "2025-02", "2025", "Fixed price", None, None, None, None, 1.0, 1.0, 1.0, None),
        ("V", "P", "O", "R", "2025-03", "2025", "Fixed price", 2.0, None, None, None, None, None, None, 7.0),
        ("V", "LEAVE", "O", "R", "2025-01", "2025", None, 9.0, 3.0, 50.0, None, None, None, None, None),
        ("V", "1", "O", "R", "2025-01", "2025", "", None, 50.0, 12.0, None, None, None, None, None),
    ]
    types = ["double"] * 8
    schema = ", ".join(f"{n} {t}" for n, t in zip(names.split(), ["string"] * 7 + types))
    wide = spark.createDataFrame(rows, schema)
    attributes = [*PROJECT_ATTRS.values(), *VERSION_ATTRS.values(), "working_days"]
    unknown = {name: F.lit(None).cast("string") for name in attributes if name not in wide.columns}
    running = planning.fixed_cumulative(wide.withColumns(unknown))
    assert rows_of(running, "project", "period", "fixed_cumulative") == [
        ("1", "2025-01", None), ("LEAVE", "2025-01", None), ("P", "2024-12", 5.0), ("P", "2025-01", 1.0), ("P", "2025-02", 1.0), ("P", "2025-03", 3.0)]
    assert rows_of(planning.days_and_absences(wide)) == [("V", "R", "2025-01", 3.0, 12.0, 15.0)]
    assert rows_of(planning.value_days(wide).where("project = 'P'"), "period", "revenue", "cost", "direct_margin") == [
        ("2024-12", 20.0, 12.0, 88.0), ("2025-01", None, None, 0.0), ("2025-02", None, 1.0, -1.0), ("2025-03", None, None, 7.0)]


def test_forecast_misses_and_backlog(spark):
    chain = [("V05", "2025-05", "", "Production"), ("V06", "2025-06", "V05", "Production"), ("V07", "2025-07", "V06", "Production")]
    rows = [("2025-06", "V05", "P", "U", "R", REVENUE, "100"), ("2025-07", "V05", "P", "U", "R", REVENUE, "50"),
            ("2025-06", "V06", "P", "U", "R", REVENUE, "80"), ("2025-07", "V06", "P", "W", "R", REVENUE, "10"),
            ("2025-07", "V07", "P", "U", "R", REVENUE, "60"), ("2025-07", "V07", "1", "U", "R", REVENUE, "999"),
            ("2025-08", "V05", "P", "U", "R", "T&M Revenue Remaining", "40"), ("2025-08", "V06", "P", "U", "R", "T&M Revenue Remaining", "30"),
            ("2025-09", "V06", "P", "U", "R", "Fixed Revenue Remaining", "5"), ("2025-09", "V06", "P", "U", "R", "Fixed Days Remaining", "2"),
            ("2025-06", "V06", "P", "U", "R", "T&M Revenue Remaining", "7")]
    pivot, versions = wide_pivot(build_cube(B.cells(spark, rows))), B.versions(spark, chain)
    org = B.edges(spark, [("Total", "U", "1.0"), ("Total", "W", "1.0")])
    # U, one month ahead: 100 against 80, and nothing (W alone was planned) against 60; two months ahead 50 against 60
    assert rows_of(forecasting.forecast_accuracy(pivot, versions, org)) == [
        ("U", 1, 2, 100.0, 140.0, -40.0, 80.0, 80 / 140), ("U", 2, 1, 50.0, 60.0, -10.0, 10.0, 10 / 60), ("W", 1, 1, 10.0, 0.0, 10.0, 10.0, None)]
    projects = spark.sql("SELECT '' AS parent_member, 'P' AS child_member, 'Acme' AS client_name, '2025-08-31' AS end_date")
    backlog = forecasting.project_backlog(pivot, projects, versions, org)
    assert rows_of(backlog.where("version = 'V06'")) == [("V06", "P", "Acme", 35.0, 2.0, 40.0, -5.0, 5.0)]


def test_stored_totals_against_months_and_members(spark):
    from planwright.operators.quality import stored_total_drift

    rows = [("2025-01", "V", "P", "U", "R", REVENUE, "10"), ("2025-01", "V", "P", "U", "R", REVENUE, "12"), ("2025-03", "V", "P", "U", "R", REVENUE, None),
            ("2025-12", "V", "P", "W", "R", REVENUE, "3"), ("2025", "V", "P", "U", "R", REVENUE, "15"), ("2025-02_YTD", "V", "P", "U", "R", REVENUE, "12"),
            ("2024", "V", "P", "U", "R", REVENUE, None), ("2025-01", "V", "P", "Total", "R", REVENUE, "20"), ("2025-01", "V", "1", "U", "R", REVENUE, "11"),
            ("2025-01", "V", "Q", "W", "R", REVENUE, "1")]
    cube = build_cube(B.cells(spark, rows))
    assert rows_of(stored_total_drift(cube, ("Presence",)), "period", "stored", "computed", "months", "drift") == sorted([
        ("2025", 15.0, 12.0, 2, 3.0), ("2025-02_YTD", 12.0, 12.0, 1, 0.0), ("2024", None, None, 0, None)], key=str)
    org = B.edges(spark, [("", "Total", "1.0"), ("Total", "U", "1.0"), ("Total", "W", "1.0"), ("Other", "U", "1.0")])
    found = forecasting.member_total_drift(
        cube, spark.createDataFrame([(REVENUE,)], "measure string"), hierarchy.leaf_closure(org), org, spark.createDataFrame([("P",), ("Q",)], "member string"))
    assert rows_of(found, "axis", "project", "org", "stored", "leaves", "leaf_sum", "drift") == [
        ("org", "P", "Total", 20.0, 1, 12.0, 8.0), ("project", "1", "U", 11.0, 1, 12.0, -1.0)]
