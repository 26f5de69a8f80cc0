"""Worked cases of the monthly wide table: NULL and blank modes, gaps, duplicates, zero guards."""

import pytest

from planwright.operators.conform import build_cube
from planwright.operators.wide import build_wide_cube, enrich, wide_pivot, wide_theoretical, wide_ytd
from planwright.session import broadcast_lookup, partitions_for, run_dir
from tests import builders as B
from tests.compare import cell_shuffles, from_files

V = "V_2025_06"


@pytest.fixture(scope="module")
def wide(spark):
    def cell(project, resource, month, measure, value):
        return (f"2025-{month}", V, project, "ORG", resource, measure, value)

    rows = [
        cell("PT", "R1", "01", "T&M Revenue", "5000"),
        cell("PT", "R1", "01", "T&M Days Produced", "10"),
        cell("PT", "R1", "01", "Days Produced + Absences", "12"),
        cell("PT", "R1", "01", "Day Rate Annual", "400"),
        cell("PT", "R1", "01", "Margin T&M", "1000"),
        cell("PT", "R1", "03", "T&M Revenue", "3000"),
        cell("PT", "R1", "03", "T&M Days Produced", "8"),
        cell("PT", "R1", "03", "T&M Days Produced", "5"),
        cell("PT", "R1", "03", "Day Rate Monthly", "450"),
        cell("PT", "R1", "03", "Day Rate Annual", "400"),
        cell("PF", "R1", "01", "Days Booked", "4"),
        cell("PF", "R1", "01", "T&M Days Produced", "9"),
        cell("PF", "R1", "01", "Day Rate Annual", "600"),
        cell("PF", "R1", "01", "Margin Fixed", "-200"),
        cell("PF", "OVERFLOW", "01", "Days Booked", "2"),
        cell("PF", "OVERFLOW", "01", "Day Rate Annual", "600"),
        cell("PB", "R1", "01", "T&M Revenue", "700"),
        cell("PB", "R1", "01", "T&M Days Produced", "2"),
        cell("PB", "R1", "01", "Day Rate Annual", "100"),
        cell("PX", "R1", "01", "T&M Revenue", "700"),
        cell("PX", "R1", "01", "T&M Days Produced", "2"),
        cell("PX", "R1", "01", "Day Rate Annual", "100"),
        cell("PT", "R2", "04", "T&M Revenue", "10"),
        cell("PT", "R2", "04", "T&M Days Produced", "0.004"),
        cell("PT", "R2", "04", "Days Produced + Absences", "1"),
        cell("PT", "R3", "02", "Budget Revenue", "1"),
        # stored totals and the placeholder period give no monthly row
        ("~", V, "PT", "ORG", "R1", "T&M Revenue", "1"),
        ("2025", V, "PT", "ORG", "R1", "T&M Revenue", "8000"),
        ("2025-03_YTD", V, "PT", "ORG", "R1", "T&M Revenue", "8000"),
    ]
    cube = build_cube(B.cells(spark, rows))
    project_dim = B.projects(spark, [
        ("ALL", "PT", "T&M", "1", ""), ("ALL", "PF", "Fixed price", "1", ""), ("ALL", "PB", "", "1", ""),
    ])
    version_dim = B.versions(spark, [(V, "2025-06", "", "Production")])
    period_dim = B.months(spark, {"2025-01": 20, "2025-02": 20, "2025-03": 25, "2025-04": 0})
    out = build_wide_cube(cube, project_dim, version_dim, period_dim).collect()
    return {(r["project"], r["resource"], r["period"][-2:]): r for r in out}


CASES = [
    # key: margin, day_rate, adjusted_days, theoretical production, theoretical rate, utilization, utilization ytd
    (("PT", "R1", "01"), 1000, 400, 10, 5000, 500, 0.6, 0.5),
    (("PT", "R1", "03"), 0, 450, 8, 3000, 375, None, 0.4),
    (("PF", "R1", "01"), -200, 600, 4, 2400, 600, None, 0.2),
    (("PF", "OVERFLOW", "01"), 0, 600, 2, None, None, None, 0.1),
    (("PB", "R1", "01"), 0, 100, 2, 700, 350, None, 0.1),
    (("PX", "R1", "01"), 0, 100, 2, 200, 100, None, 0.1),
    (("PT", "R2", "04"), 0, None, 0.004, 10, None, None, None),
    (("PT", "R3", "02"), 0, None, None, None, None, None, None),
]


def test_only_month_rows(wide):
    assert len(wide) == len(CASES)


@pytest.mark.parametrize("key,margin,rate,adjusted,production,theo_rate,util,util_ytd", CASES)
def test_case(wide, key, margin, rate, adjusted, production, theo_rate, util, util_ytd):
    r = wide[key]
    got = (r["margin"], r["day_rate"], r["adjusted_days"], r["theoretical_production"],
           r["theoretical_day_rate"], r["utilization"], r["utilization_ytd"])
    want = (margin, rate, adjusted, production, theo_rate, util, util_ytd)
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w)


def test_sixty_four_columns(wide):
    assert len(next(iter(wide.values()))) == 64


def test_last_ytd_equals_year_sum(spark):
    rows = [(f"2025-{m:02d}", V, "PT", "ORG", "R1", "T&M Revenue", str(10 * m)) for m in range(1, 13)]
    cube = build_cube(B.cells(spark, rows))
    wide = build_wide_cube(
        cube, B.projects(spark, [("ALL", "PT", "T&M", "1", "")]),
        B.versions(spark, [(V, "2025-06", "", "Production")]),
        B.months(spark, {f"2025-{m:02d}": 20 for m in range(1, 13)}),
    )
    dec = wide.filter("period = '2025-12'").first()
    assert dec["t_m_revenue_ytd"] == sum(10 * m for m in range(1, 13))


def _tables(spark):
    place = run_dir(spark, "wide-test")
    cube = build_cube(B.cells(spark, [("2025-01", V, "PT", "ORG", "R1", "T&M Revenue", "5")]))
    dims = B.projects(spark, [("ALL", "PT", "T&M", "1", "")]), B.versions(spark, [(V, "2025-06", "", "Production")])
    return cube, *[from_files(dim, f"{place}/{i}") for i, dim in enumerate((*dims, B.months(spark, {"2025-01": 20})))]


def test_versions_lie_together_when_the_table_is_stored(spark):
    found = build_wide_cube(*_tables(spark), in_order=True)
    [dealt] = cell_shuffles(found)
    assert dealt.startswith("rangepartitioning(version#") and found.count() == 1


def test_monthly_table_shuffles_its_cells_once(spark):
    assert len(cell_shuffles(build_wide_cube(*_tables(spark)))) == 1


def test_year_to_date_shuffles_its_cells_once(spark):
    cube, *dims = _tables(spark)
    assert len(cell_shuffles(wide_ytd(enrich(wide_pivot(cube), *dims)))) == 1


def test_more_input_is_dealt_to_more_partitions(spark):
    cube, *dims = _tables(spark)
    few, many = partitions_for(cube.coalesce(2)), partitions_for(cube.repartition(20))
    assert few < many == 160
    dealt = cell_shuffles(wide_theoretical(enrich(wide_pivot(cube.coalesce(2)), *dims)))[0]
    assert f", {few})" in dealt
    dealt = cell_shuffles(wide_theoretical(enrich(wide_pivot(cube.repartition(20)), *dims)))[0]
    assert ", 160)" in dealt


@pytest.fixture
def no_small_tables(spark):
    """As if every lookup were above the size that Spark broadcasts unasked."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_stored_table_leaves_its_rows_in_place_however_many_projects(spark, no_small_tables):
    found = build_wide_cube(*_tables(spark), in_order=True)
    [dealt] = cell_shuffles(found)
    assert dealt.startswith("rangepartitioning(version#") and found.first()["billing_mode"] == "T&M"


def test_partitions_grow_beyond_two_hundred_with_large_input(spark):
    cube, *_ = _tables(spark)
    assert [partitions_for(cube.repartition(n)) for n in (20, 30, 50, 60, 200)] == [160, 200, 200, 480, 1600]


def test_only_a_lookup_of_bounded_length_is_broadcast(spark, no_small_tables):
    rows, lookup = spark.range(9), spark.range(3)
    for most, way in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        joined = rows.join(broadcast_lookup(lookup, most), "id", "left")
        assert way in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 9


def test_monthly_table_stays_in_place_however_many_projects(spark, no_small_tables):
    assert len(cell_shuffles(build_wide_cube(*_tables(spark)))) == 1


def test_theoretical_values_stay_in_place_however_many_projects(spark, no_small_tables):
    cube, *dims = _tables(spark)
    assert len(cell_shuffles(wide_theoretical(enrich(wide_pivot(cube), *dims)))) == 1


def test_running_sums_stay_in_place_however_many_projects(spark, no_small_tables):
    cube, *dims = _tables(spark)
    assert len(cell_shuffles(wide_ytd(enrich(wide_pivot(cube), *dims)))) == 1
