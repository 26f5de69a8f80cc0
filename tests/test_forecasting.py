"""Worked cases of the forecast reports, and the repair of quarantined cells. All rows are made up for the tests."""

import os

from planwright.operators import forecasting
from planwright.operators.conform import build_cube
from planwright.operators.wide import wide_pivot
from planwright.session import run_dir
from tests import builders as B
from tests.compare import cell_shuffles, from_files

CHAIN = [("V05", "2025-05", "", "Production"), ("V06", "2025-06", "V05", "Production"), ("V07", "2025-07", "V06", "Production")]


def test_fixed_price_days_come_from_the_version_in_which_the_month_was_current(spark):
    projects = B.projects(spark, [("CL", "P", "Fixed price", "1", ""), ("CL", "T", "T&M", "1", "")])
    rows = [
        ("2025-04", "V05", "P", "O", "R", "Fixed Days (Cumulative)", "10"),
        ("2025-05", "V05", "P", "O", "R", "Fixed Days (Cumulative)", "14"),
        ("2025-06", "V06", "P", "O", "R", "Fixed Days (Cumulative)", "20"),
        ("2025-05", "V07", "P", "O", "R", "Fixed Days (Cumulative)", "99"),
        ("2025-08", "V07", "P", "O", "R", "Days Consumed", "3"),
        ("2025-09", "V07", "P", "O", "R", "Fixed Days Remaining", "2"),
        ("2025-08", "V07", "P", "O", "R", "T&M Days Produced", "1"),
        ("2025-08", "V07", "T", "O", "R", "Days Consumed", "50"),
    ]
    out = forecasting.days_forecast(build_cube(B.cells(spark, rows)), projects, B.versions(spark, CHAIN))
    got = {r.period: (r.tm_days, r.fixed_days, r.ytd, r.to_go, r.forecast) for r in out.where("version = 'V07'").collect()}
    assert got == {
        "2025-05": (None, 4.0, 4.0, 26.0, 30.0),
        "2025-06": (None, 20.0, 24.0, 6.0, 30.0),
        "2025-08": (1.0, 3.0, 28.0, 2.0, 30.0),
        "2025-09": (None, 2.0, 30.0, 0.0, 30.0),
    }


def test_a_cumulative_measure_counts_with_its_latest_month(spark):
    rows = [
        ("2025-01", "V", "P", "O", "R", "Budget Fixed Days", "5"),
        ("2025-02", "V", "P", "O", "R", "Budget Fixed Days", "5"),
        ("2025-01", "V", "P", "O", "R", "Fixed Days (Cumulative)", "4"),
        ("2025-03", "V", "P", "O", "R", "Fixed Days (Cumulative)", "12"),
        ("2025-04", "V", "P", "O", "R", "Fixed Days (Cumulative)", "n/a"),
        ("2025-03", "V", "1", "O", "R", "Fixed Days (Cumulative)", "900"),
        ("2025-03", "V", "P", "Total", "R", "Fixed Days (Cumulative)", "900"),
    ]
    out = forecasting.budget_variance(build_cube(B.cells(spark, rows)), B.edges(spark, [("Total", "O", "1.0")])).collect()
    assert [tuple(r) for r in out] == [("V", "O", "2025", "fixed_days", 10.0, 12.0, 2.0, 0.2)]


def test_capacity_leaves_out_holidays_and_days_before_joining(spark):
    people = spark.sql("SELECT '' AS parent_member, 'R' AS child_member, '2025-05-05' AS start_date, '' AS end_date, 'O' AS org_unit")
    units = spark.sql("SELECT 'Total' AS parent_member, 'O' AS child_member, 'FR' AS country")
    holidays = spark.sql("SELECT DATE '2025-05-08' AS holiday_date, 'FR' AS country UNION ALL SELECT DATE '2025-05-09', 'DE'")
    rows = [("2025-05", "V", "P", "O", "R", "Days Booked", "18"), ("2025-05", "V", "LEAVE", "O", "R", "Absence Days", "4")]
    out = forecasting.staffing_load(wide_pivot(build_cube(B.cells(spark, rows))), people, units, holidays).collect()
    # 20 weekdays from 5 May on, less one holiday
    assert [tuple(r) for r in out] == [("V", "R", "2025-05", 18.0, 4.0, 19, 3.0)]


def test_totals_of_members_meet_their_leaves_in_one_shuffle(spark):
    rows = [("2025-01", "V", "P", org, "R", "T&M Revenue", value) for org, value in (("A", "9"), ("U", "4"), ("W", "3"))]
    org = B.edges(spark, [("", "A", "1.0"), ("A", "U", "1.0"), ("A", "W", "1.0")])
    links = spark.createDataFrame([("A", "U"), ("A", "W")], "node string, leaf string")
    measures, bookings = spark.createDataFrame([("T&M Revenue",)], "measure string"), spark.createDataFrame([("Q",)], "member string")
    drift = forecasting.member_total_drift(build_cube(B.cells(spark, rows)), measures, links, org, bookings)
    assert sum("REPARTITION_BY_NUM" in dealt for dealt in cell_shuffles(drift)) == 1
    assert not any("axis#" in dealt for dealt in cell_shuffles(drift))
    assert [(r.axis, r.org, r.stored, r.leaves, r.leaf_sum, r.drift) for r in drift.collect()] == [("org", "A", 9.0, 2, 7.0, 2.0)]


def test_all_versions_of_a_cell_meet_in_one_shuffle(spark):
    rows = [("2025-01", "V1", "P", "U", "R", "T&M Days Produced", "3")]
    versions = B.versions(spark, [("V1", "2025-01", "", "Production")])
    projects = from_files(B.projects(spark, [("ALL", "P", "T&M", "1", "")]), run_dir(spark, "projects-test"))
    days = forecasting.days_forecast(build_cube(B.cells(spark, rows)), projects, versions)
    by_cell = [dealt for dealt in cell_shuffles(days) if "resource#" in dealt]
    assert by_cell and all("REPARTITION_BY_NUM" in dealt for dealt in by_cell)
