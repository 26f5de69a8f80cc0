"""Jobs over a folder of raw extracts: each takes (spark, source_dir) and returns a DataFrame.

`source_dir` holds the cell export `cube_cells.parquet`, the six `*_members.parquet`
edge lists, `title_rates.parquet` and `public_holidays.parquet`. Report parameters
(version, dates, roots) are keyword arguments whose defaults describe the standard
mid-2025 report set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.values import is_month
from planwright.operators import (
    allocation, conform, forecasting, hierarchy, merged_totals, planning, quality, query, reviews, totals, versions, wide,
)
from planwright.operators.ranking import top_rows
from planwright.session import run_dir, tables_dir
from planwright.sources import materialize, read_cells, read_dimension, read_materialized, read_table
from planwright.spec import DEFAULT_SPEC, DIMENSION_TABLES, RAW_TABLES

AS_OF = dt.date(2025, 6, 15)
CURRENT = "FC_2025_06"
FIRST, LAST = "2025-01", "2025-06"
REVENUE = DEFAULT_SPEC.revenue


# ---------------------------------------------------------------- shared inputs


def cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.build_cube(read_cells(spark, source_dir))


def _dim(spark, source_dir, name):
    return read_dimension(spark, source_dir, name)


def _raw_dims(spark, source_dir):
    return {name: _dim(spark, source_dir, name) for name in DIMENSION_TABLES}


def _pivot(spark, source_dir, **layout):
    return wide.wide_pivot(cube(spark, source_dir), **layout)


def _enriched(spark, source_dir):
    return wide.enrich(
        _pivot(spark, source_dir), _dim(spark, source_dir, "project"),
        _dim(spark, source_dir, "version"), _dim(spark, source_dir, "period"),
    )


def _wide(spark, source_dir):
    return wide.build_wide_cube(
        cube(spark, source_dir), _dim(spark, source_dir, "project"),
        _dim(spark, source_dir, "version"), _dim(spark, source_dir, "period"),
    )


# ---------------------------------------------------------------- conform


def _stored(built: DataFrame, name: str) -> DataFrame:
    """Replace the stored table of that name in full, and return it as stored."""
    spark = built.sparkSession
    materialize(built, tables_dir(spark), name)
    return read_materialized(spark, tables_dir(spark), name)


def build_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tall cube: conformed coordinates, value text and parsed number."""
    return _stored(cube(spark, source_dir), "build_cube")


def build_dim_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "period")), "build_dim_period")


def build_dim_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "version")), "build_dim_version")


def build_dim_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "project")), "build_dim_project")


def build_dim_org(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "org")), "build_dim_org")


def build_dim_resource(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "resource")), "build_dim_resource")


def build_dim_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(conform.build_dimension(_dim(spark, source_dir, "measure")), "build_dim_measure")


# ---------------------------------------------------------------- monthly wide table


def wide_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cells pivoted to one row per month and cell, one column per measure."""
    return _pivot(spark, source_dir)


def wide_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivoted rows with project, version and calendar attributes and simple derived measures."""
    return _enriched(spark, source_dir)


def wide_theoretical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Theoretical production, theoretical day rate and monthly utilization per enriched row."""
    return wide.wide_theoretical(_enriched(spark, source_dir))


def wide_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date running sums and utilization per cell and year."""
    return wide.wide_ytd(_enriched(spark, source_dir))


def build_wide_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 64-column monthly table."""
    return _wide(spark, source_dir)


# ---------------------------------------------------------------- hierarchies


def descendants(spark: SparkSession, source_dir: str, root: str = "Group Total") -> DataFrame:
    """The root org node and everything below it, with shortest depth."""
    edges = hierarchy.edge_table(_dim(spark, source_dir, "org"))
    return hierarchy.descendants(spark, edges, root)


def subtree_cells(spark: SparkSession, source_dir: str, root: str = "Brightfold Consulting") -> DataFrame:
    """Cube cells booked on a leaf org below the root, each cell once."""
    return hierarchy.subtree_cells(spark, cube(spark, source_dir), _dim(spark, source_dir, "org"), "org", root)


def subtree_total(spark: SparkSession, source_dir: str, root: str = "Group Total", measure: str = REVENUE,
                  version: str = CURRENT, year: str = "2025") -> DataFrame:
    """One total over the distinct leaf orgs below the root; stored totals and weights ignored."""
    c = cube(spark, source_dir)
    cells = c.filter((F.col("measure") == measure) & (F.col("version") == version) & is_month("period")
                     & F.col("period").startswith(year))
    return hierarchy.subtree_total(spark, cells, _dim(spark, source_dir, "org"), "org", root)


def _org_revenue_months(spark, source_dir):
    c = cube(spark, source_dir)
    return c.filter((F.col("measure") == REVENUE) & is_month("period"))


def consolidate_leaves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every consolidated org node per version and month from its distinct leaves."""
    return hierarchy.consolidate(_org_revenue_months(spark, source_dir), _dim(spark, source_dir, "org"), "org",
                                 ["version", "period"])


def consolidate_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every consolidated org node as the weighted sum of its leaves along every path."""
    return hierarchy.consolidate(_org_revenue_months(spark, source_dir), _dim(spark, source_dir, "org"), "org",
                                 ["version", "period"], weighted=True)


def hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ancestor-descendant pairs of all six dimensions, traversed together level by level."""
    return hierarchy.closure(hierarchy.tagged_edges(_raw_dims(spark, source_dir)))


def hierarchy_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members on a cycle of edges, in any dimension; empty when all are acyclic."""
    return hierarchy.cycle_members(hierarchy.tagged_edges(_raw_dims(spark, source_dir)))


def leaf_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf members of every dimension."""
    from functools import reduce

    parts = [
        hierarchy.leaves_of(df).select(F.lit(name).alias("dimension"), "member")
        for name, df in _raw_dims(spark, source_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- calendar and versions


def period_hierarchy(spark: SparkSession, source_dir: str, first_month: str = DEFAULT_SPEC.first_month,
                     last_month: str = DEFAULT_SPEC.last_month, country: str = DEFAULT_SPEC.holiday_country) -> DataFrame:
    """Month edges of the calendar with quarter, YTD and YTG parents and working days."""
    from planwright.operators.calendar import month_edges

    return month_edges(read_table(spark, source_dir, "public_holidays"), first_month, last_month, country)


def version_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version attributes derived from the codes found in the facts."""
    return planning.version_chain(read_cells(spark, source_dir))


def current_version(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The default version for `as_of`."""
    return query.current_version(_dim(spark, source_dir, "version"), as_of)


def compare_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version's monthly T&M revenue beside its predecessor's, with the revision."""
    return planning.compare_versions_from_cells(cube(spark, source_dir), _dim(spark, source_dir, "version"), REVENUE)


# ---------------------------------------------------------------- slices and totals


def slice_cube(spark: SparkSession, source_dir: str, measure: str = REVENUE, version: str = CURRENT,
               first_month: str = FIRST, last_month: str = LAST) -> DataFrame:
    return query.slice_cube(cube(spark, source_dir), measure, version, first_month, last_month)


def read_stored_total(spark: SparkSession, source_dir: str, period: str = "2025", version: str = CURRENT,
                      measure: str = REVENUE) -> DataFrame:
    return query.read_stored_total(cube(spark, source_dir), period, version, measure)


def exclude_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return query.exclude_members(cube(spark, source_dir), _dim(spark, source_dir, "org"))


def members_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active fixed-price projects."""
    p = _dim(spark, source_dir, "project")
    return query.members_where(p, (F.col("billing_mode") == DEFAULT_SPEC.fixed_price) & (F.col("is_active") == "1"))


def scenario_filter(spark: SparkSession, source_dir: str, kind: str = DEFAULT_SPEC.production) -> DataFrame:
    return query.scenario_filter(cube(spark, source_dir), _dim(spark, source_dir, "version"), kind)


def total_by_label(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """T&M revenue of the current version, first half of 2025, per person's display name."""
    cells = query.slice_current(cube(spark, source_dir), _dim(spark, source_dir, "version"), as_of, REVENUE, FIRST, LAST)
    labels = query.member_labels(_dim(spark, source_dir, "resource"), "full_name", leaves_only=True)
    return query.total_by_label(cells, "resource", labels)


def total_by_attribute(spark: SparkSession, source_dir: str, version: str = CURRENT, year: str = "2025") -> DataFrame:
    """Days booked on fixed-price projects per project name."""
    c = cube(spark, source_dir)
    cells = c.filter((F.col("measure") == DEFAULT_SPEC.booked_days) & (F.col("version") == version)
                     & is_month("period") & F.col("period").startswith(year))
    return query.total_by_attribute(cells, "project", _dim(spark, source_dir, "project"),
                                    F.col("billing_mode") == DEFAULT_SPEC.fixed_price, "name")


def total_by_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-half 2025 T&M revenue per org member, in the standard version."""
    return query.total_by_axis(query.slice_cube(cube(spark, source_dir), REVENUE, CURRENT, FIRST, LAST), "org")


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return query.order_totals(total_by_axis(spark, source_dir), "org").select("org", "total", "rank")


def annual_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.annual_total(_wide(spark, source_dir))


def team_day_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.team_day_rate(_wide(spark, source_dir))


def team_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.team_utilization(_wide(spark, source_dir))


def measure_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.measure_coverage(read_cells(spark, source_dir), _dim(spark, source_dir, "measure"))


def rate_quantiles_by_title(spark: SparkSession, source_dir: str, version: str = CURRENT,
                            accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of annual day rates per job title, from mergeable quantile sketches."""
    from planwright.operators.stats import rate_quantiles

    c = cube(spark, source_dir)
    values = c.filter((F.col("measure") == DEFAULT_SPEC.day_rate_annual) & (F.col("version") == version)
                      & is_month("period") & F.col("value_num").isNotNull())
    return rate_quantiles(values, _dim(spark, source_dir, "resource"), accuracy)


def approx_active_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct people producing T&M days per version, org and year."""
    from planwright.operators.stats import active_resources

    return active_resources(cube(spark, source_dir))


# ---------------------------------------------------------------- planning rules


def _version_dim(spark, source_dir):
    return _dim(spark, source_dir, "version")


def fixed_past(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.fixed_past(cube(spark, source_dir), _version_dim(spark, source_dir))


def fixed_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.fixed_current(cube(spark, source_dir), _version_dim(spark, source_dir))


def fixed_future(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.fixed_future(cube(spark, source_dir), _version_dim(spark, source_dir))


def fixed_price_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frozen past, differenced current and projected future fixed-price output, kept as its own table."""
    from planwright.plans.models import stored_fixed_price_production

    return stored_fixed_price_production(spark, source_dir)


def allocate_to_children(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.allocate_to_children(
        cube(spark, source_dir), _dim(spark, source_dir, "project"), _version_dim(spark, source_dir)
    )


def fixed_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.fixed_cumulative(_wide(spark, source_dir))


def total_production(spark: SparkSession, source_dir: str) -> DataFrame:
    fixed = planning.fixed_price_production(cube(spark, source_dir), _version_dim(spark, source_dir))
    return planning.total_production(_wide(spark, source_dir), fixed)


def cumulative_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    spec = DEFAULT_SPEC
    return planning.cumulative_alias(cube(spark, source_dir), (spec.revenue, spec.tm_days, spec.consumed_days))


def ytd_in_version_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.ytd_in_version_year(_pivot(spark, source_dir), _version_dim(spark, source_dir))


def year_to_go(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.year_to_go(_pivot(spark, source_dir))


def annual_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.annual_forecast(_pivot(spark, source_dir), _version_dim(spark, source_dir))


def annual_forecast_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.annual_forecast_by_unit(annual_forecast(spark, source_dir))


def day_rate_december(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.day_rate_december(_pivot(spark, source_dir))


def overflow_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.overflow_days(cube(spark, source_dir), _dim(spark, source_dir, "project"))


def _overflow_production(spark, source_dir):
    return planning.overflow_production(cube(spark, source_dir), _wide(spark, source_dir),
                                        _dim(spark, source_dir, "project"))


def overflow_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return _overflow_production(spark, source_dir).drop("stored_overflow")


def overflow_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.overflow_reconciliation(_overflow_production(spark, source_dir))


def presence(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    return planning.presence(cube(spark, source_dir), _dim(spark, source_dir, "resource"), version)


def days_and_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.days_and_absences(_wide(spark, source_dir))


def _potential(spark, source_dir, version):
    used = planning.days_and_absences(_wide(spark, source_dir)).filter(F.col("version") == version)
    return planning.production_potential(
        used, presence(spark, source_dir, version), _dim(spark, source_dir, "period"),
        _dim(spark, source_dir, "resource"), read_table(spark, source_dir, "title_rates"),
    )


def production_potential(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    return _potential(spark, source_dir, version)


def capacity_bench_report(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    """Unused capacity value and idle people per organisation unit and month."""
    return planning.capacity_bench(_potential(spark, source_dir, version), _dim(spark, source_dir, "resource"))


def value_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.value_days(_wide(spark, source_dir))


# ---------------------------------------------------------------- quality


def check_parse_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_parse_rate(read_cells(spark, source_dir))


def check_additivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_additivity(cube(spark, source_dir))


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose lookup attributes disagree between edges, as used by the monthly build."""
    projects = wide.project_lookup(_dim(spark, source_dir, "project")).withColumnRenamed("_project", "member")
    versions = wide.version_lookup(_dim(spark, source_dir, "version")).withColumnRenamed("_version", "member")
    months = wide.working_days_lookup(_dim(spark, source_dir, "period")).withColumnRenamed("_period", "member")
    return quality.check_join_fanout({"project": projects, "version": versions, "period": months})


def orphan_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_members(read_cells(spark, source_dir), _raw_dims(spark, source_dir))


def duplicate_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_cells(read_cells(spark, source_dir))


def version_revision_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and adjusted days per org unit, each version beside its predecessor."""
    return planning.version_revision_by_unit(_wide(spark, source_dir), _dim(spark, source_dir, "version"))


def leaf_fact_coverage(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    """Per dimension, leaves with and without cells in the version, to spot dead members and missing bookings."""
    return quality.leaf_fact_coverage(cube(spark, source_dir), _raw_dims(spark, source_dir), version)


def stored_total_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored year and month-to-date totals against the sum of their months, additive measures only."""
    return quality.stored_total_drift(cube(spark, source_dir), DEFAULT_SPEC.non_additive)


def extract_base_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells with a real non-zero value whose six coordinates are all base members."""
    from planwright.operators.extract import base_cells

    return base_cells(cube(spark, source_dir), _raw_dims(spark, source_dir))


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_census({t: read_table(spark, source_dir, t) for t in RAW_TABLES})


def preview_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview_rows({t: read_table(spark, source_dir, t) for t in RAW_TABLES})


def run_model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eighteen data tests over freshly built tables."""
    from planwright.plans.models import rebuild

    return rebuild(spark, source_dir)["tests"]


def rebuild_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store all eight models, test them, and report what was written."""
    from planwright.plans.models import rebuild

    return rebuild(spark, source_dir)["report"]


def refresh_version_partition(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    from planwright.plans.models import refresh_version

    return refresh_version(spark, source_dir, version)


def export_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from planwright.plans.models import export_extracts

    return export_extracts(spark, source_dir)


def validate_raw_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    from planwright.plans.models import validate_and_split

    return validate_and_split(spark, source_dir)


def run_sql_over_models(spark: SparkSession, source_dir: str,
                        sql: str = "SELECT version, year, SUM(t_m_revenue) AS t_m_revenue, "
                                   "SUM(adjusted_days) AS adjusted_days FROM build_wide_cube "
                                   "GROUP BY version, year") -> DataFrame:
    from planwright.plans.models import sql_over_models

    return sql_over_models(spark, source_dir, sql)


# ---------------------------------------------------------------- reports


def resource_production_current(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """People ranked by first-half T&M revenue in the current forecast, technical members excluded."""
    c = cube(spark, source_dir)
    cells = query.slice_current(c, _dim(spark, source_dir, "version"), as_of, REVENUE, FIRST, LAST)
    cells = query.exclude_members(cells, _dim(spark, source_dir, "org"))
    labels = query.member_labels(_dim(spark, source_dir, "resource"), "full_name", leaves_only=True)
    totals = query.total_by_label(cells, "resource", labels)
    return query.order_totals(totals, "label").select("label", "total", "rank")


def unit_ytd_production(spark: SparkSession, source_dir: str, version: str = CURRENT) -> DataFrame:
    """Year-to-date T&M revenue for every org node, leaves and consolidated."""
    org = _dim(spark, source_dir, "org")
    cells = query.slice_cube(cube(spark, source_dir), REVENUE, version, FIRST, LAST)
    links = hierarchy.leaf_closure(org, include_self=True)
    totals = hierarchy.rollup(cells, "org", links, [])
    leaves = hierarchy.leaves_of(org).withColumn("is_leaf", F.lit(True))
    return totals.join(F.broadcast(leaves), totals["node"] == leaves["member"], "left").select(
        "node", F.coalesce(F.col("is_leaf"), F.lit(False)).alias("is_leaf"), F.col("value").alias("total")
    )


def forecast_revision_report(spark: SparkSession, source_dir: str, version: str = CURRENT, year: str = "2025") -> DataFrame:
    """Per client: this year's revenue in the current and the previous version, and the move."""
    vdim = _dim(spark, source_dir, "version")
    previous = vdim.filter(F.col("child_member") == version).select("previous_version").distinct().collect()
    versions = [version, *(row[0] for row in previous if row[0])]
    # named versions let the scan skip all others
    cells = cube(spark, source_dir).filter(F.col("version").isin(versions))
    compared = planning.compare_versions_from_cells(cells, vdim.filter(F.col("child_member") == version), REVENUE)
    rows = compared.filter((F.col("version") == version) & F.col("period").startswith(year))
    # one row per project before the client lookup, however many cells a project has
    per_project = rows.groupBy("project").agg(F.sum("value").alias("_cur"), F.sum("previous_value").alias("_prev"))
    clients = query.member_labels(_dim(spark, source_dir, "project"), "client_name")
    joined = per_project.join(clients, per_project["project"] == clients["_member"], "left")
    out = joined.groupBy(F.col("label").alias("client_name")).agg(
        F.coalesce(F.sum("_cur"), F.lit(0.0)).alias("current"),
        F.coalesce(F.sum("_prev"), F.lit(0.0)).alias("previous"),
    )
    return out.withColumn("revision", F.col("current") - F.col("previous"))


def client_margin_ranking(spark: SparkSession, source_dir: str, version: str = CURRENT, year: str = "2025",
                          k: int = 20) -> DataFrame:
    """The k clients with the largest margin this year in the current forecast."""
    rows = _wide(spark, source_dir).filter((F.col("version") == version) & (F.col("year") == year))
    totals = rows.groupBy("client_name").agg(F.sum("margin").alias("margin"))
    return top_rows(totals, [F.col("margin").desc(), F.col("client_name").asc_nulls_last()], k).select(
        "client_name", "margin", "rank"
    )


def budget_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue and days per org unit against the budget, in total and by billing mode."""
    return forecasting.budget_variance(cube(spark, source_dir), _dim(spark, source_dir, "org"))


def days_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production days per cell and month, time and materials plus fixed price, with yearly figures."""
    days = forecasting.days_forecast(
        cube(spark, source_dir), _dim(spark, source_dir, "project"), _dim(spark, source_dir, "version")
    )
    return days.select(
        "version", "project", "org", "resource", "period", "tm_days", "fixed_days", "total_days", "ytd", "to_go", "forecast"
    )


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecasts against later actuals per org unit and months ahead."""
    return forecasting.forecast_accuracy(
        _pivot(spark, source_dir), _dim(spark, source_dir, "version"), _dim(spark, source_dir, "org")
    )


def project_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work still to deliver per forecast and project, and what is planned after the project's end."""
    return forecasting.project_backlog(
        _pivot(spark, source_dir), _dim(spark, source_dir, "project"), _dim(spark, source_dir, "version"),
        _dim(spark, source_dir, "org"),
    )


def staffing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """People booked beyond the working days they have in a month."""
    return forecasting.staffing_load(
        _pivot(spark, source_dir), _dim(spark, source_dir, "resource"), _dim(spark, source_dir, "org"),
        read_table(spark, source_dir, "public_holidays"),
    )


def stored_total_drift_by_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored company and all-bookings totals against the leaf cells they stand for."""
    org, project = _dim(spark, source_dir, "org"), _dim(spark, source_dir, "project")
    additive = _dim(spark, source_dir, "measure").filter(F.col("parent_member").isin(*DEFAULT_SPEC.additive_families))
    return forecasting.member_total_drift(
        cube(spark, source_dir), additive.select(F.col("child_member").alias("measure")), hierarchy.leaf_closure(org), org,
        hierarchy.subtree_leaves(spark, project, DEFAULT_SPEC.all_bookings),
    )


def repair_raw_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined cells won back by mending their measure label or number; those without a clash join the clean cells."""
    from planwright.plans.models import repair_and_merge

    return repair_and_merge(spark, source_dir)


# ---------------------------------------------------------------- dealing out, consolidation and reviews


def budget_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budgets entered for a whole company or year, dealt to the units and months below in proportion to production."""
    return allocation.spread_budgets(cube(spark, source_dir), _dim(spark, source_dir, "org"))


def staffing_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which idle people take over planned work that nobody is named for, per forecast, unit and month."""
    return allocation.propose_staffing(
        _pivot(spark, source_dir), _dim(spark, source_dir, "resource"), _dim(spark, source_dir, "org"),
        _dim(spark, source_dir, "version"), read_table(spark, source_dir, "public_holidays"),
    )


def consolidate_all_axes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue, days and day rate of every combination of organisation, project and resource nodes, kept as a table."""
    return _stored(totals.consolidate_axes(_pivot(spark, source_dir), _raw_dims(spark, source_dir)), "consolidated_axes")


def check_leaf_total_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored totals that sit beside leaf cells they summarise, where a plain sum would count the same work twice."""
    return totals.leaf_total_mix(cube(spark, source_dir), _raw_dims(spark, source_dir))


def revision_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each unit's revenue forecast for the year moved since the previous forecast."""
    return reviews.revision_bridge(_pivot(spark, source_dir), _version_dim(spark, source_dir), _dim(spark, source_dir, "org"))


def assignment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each person works on a project without a break, and how long they are free afterwards."""
    months = _pivot(spark, source_dir, together=("version", "resource"))
    return reviews.assignment_periods(months, _dim(spark, source_dir, "org")).select(
        "version", "resource", "project", "first_month", "last_month", "months", "days", "free_months"
    )


def unusual_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly values far outside what the same team plans, to catch wrong entries."""
    return reviews.unusual_values(cube(spark, source_dir), _dim(spark, source_dir, "org"))


def store_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each forecast version stored as its changes against the version before."""
    return versions.store_all_versions(cube(spark, source_dir), _version_dim(spark, source_dir), tables_dir(spark))


def merge_total_changes(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Stored monthly totals of every organisation node, moved by what has changed in the cells since the last run."""
    place = place or f"{tables_dir(spark)}/node_totals"
    return merged_totals.refresh_totals(
        cube(spark, source_dir), _dim(spark, source_dir, "org"), _dim(spark, source_dir, "measure"), place
    )


def stream_node_totals(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Monthly totals of every organisation node, from the cell files read as a stream.

    Given the `place` of an earlier run, only files that arrived since then are read.
    """
    from planwright.streaming import read_node_totals, start_node_totals

    place = place or run_dir(spark, "node-totals")
    dims = [_dim(spark, source_dir, name) for name in ("org", "measure")]
    start_node_totals(spark, f"{source_dir.rstrip('/')}/cube_cells*.parquet", *dims, place).awaitTermination()
    return read_node_totals(spark, place)
