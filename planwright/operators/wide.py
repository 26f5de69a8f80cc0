"""The monthly wide table: pivot, enrich with attributes, derive, accumulate year to date.

Plan shape: one shuffle brings the months and measures of a cell together while they are
still narrow rows. The pivot, broadcast joins to the project, version and period lookups, and
one window over the cell and year shared by all eight running sums follow in the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions import derived as D
from planwright.functions.values import is_month, month_of, year_of
from planwright.session import broadcast_lookup, partitions_for
from planwright.spec import CELL, DEFAULT_SPEC, WIDE_KEYS, CubeSpec

PROJECT_ATTRS = {
    "billing_mode": "billing_mode",
    "is_project": "is_project",
    "business_unit": "business_unit",
    "manager": "manager",
    "client_id": "client_id",
    "client_name": "client_name",
    "name": "project_name",
}
VERSION_ATTRS = {
    "year": "version_year",
    "month_name": "version_month",
    "alias": "version_alias",
    "current_month": "version_current_month",
    "previous_version": "previous_version",
    "next_version": "next_version",
    "version_type": "version_type",
}
YTD_SOURCES = (
    "t_m_revenue",
    "t_m_days_produced",
    "days_booked",
    "days_consumed",
    "adjusted_days",
    "margin",
    "margin_t_m",
)


def pivot_measures(cube: DataFrame, keys=WIDE_KEYS, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Tall to wide in one aggregate: the largest value of each listed measure per key.

    A key whose rows hold only unlisted measures still gives a row, all NULL.
    Conditional maxima need one shuffle at most, where `pivot()` would need two.
    """
    aggs = [
        F.max(F.when(F.col("measure") == label, F.col("value_num"))).alias(column)
        for label, column in spec.measure_columns.items()
    ]
    return cube.groupBy(*keys).agg(*aggs)


def wide_pivot(cube: DataFrame, spec: CubeSpec = DEFAULT_SPEC, together: tuple[str, ...] = CELL,
               in_order: bool = False) -> DataFrame:
    """Monthly cells of the tall cube pivoted to one row per month and cell.

    Rows that agree in the `together` columns, some of the cell's, meet in one partition, so
    later steps by these columns need no shuffle. With `in_order`, each partition holds a
    range of their values, which takes another pass over the cells.
    """
    months = cube.filter(is_month("period")).select(*WIDE_KEYS, "measure", "value_num")
    deal = months.repartitionByRange if in_order else months.repartition
    return pivot_measures(deal(partitions_for(cube), *together), WIDE_KEYS, spec)


def project_lookup(project_dim: DataFrame) -> DataFrame:
    """Distinct project attribute tuples; conflicting edges give several tuples."""
    return project_dim.select(
        F.col("child_member").alias("_project"),
        *[F.col(src).alias(dst) for src, dst in PROJECT_ATTRS.items()],
    ).distinct()


def version_lookup(version_dim: DataFrame) -> DataFrame:
    """Distinct version attribute tuples."""
    return version_dim.select(
        F.col("child_member").alias("_version"),
        *[F.col(src).alias(dst) for src, dst in VERSION_ATTRS.items()],
    ).distinct()


def working_days_lookup(period_dim: DataFrame) -> DataFrame:
    """Distinct (month, working days) for month members with a positive capacity."""
    return (
        period_dim.filter(is_month("child_member") & (F.col("working_days") > 0))
        .select(F.col("child_member").alias("_period"), "working_days")
        .distinct()
    )


def join_project_attrs(rows: DataFrame, project_dim: DataFrame) -> DataFrame:
    """Left join of the project attributes; a project with conflicting edges repeats the row.

    The lookup is broadcast, also above the planner's size threshold. A shuffle by project
    would move every wide row, and bring all rows of a booking that many cells share into one task.
    """
    projects = broadcast_lookup(project_lookup(project_dim))
    return rows.join(projects, rows["project"] == projects["_project"], "left").drop("_project")


def join_version_attrs(rows: DataFrame, version_dim: DataFrame) -> DataFrame:
    """Left join of the version attributes; the version list is bounded, so it is broadcast."""
    versions = F.broadcast(version_lookup(version_dim))
    return rows.join(versions, rows["version"] == versions["_version"], "left").drop("_version")


def join_working_days(rows: DataFrame, period_dim: DataFrame) -> DataFrame:
    """Left join of the month's working days (NULL when absent or not positive), broadcast."""
    months = F.broadcast(working_days_lookup(period_dim))
    return rows.join(months, rows["period"] == months["_period"], "left").drop("_period")


def enrich(pivot: DataFrame, project_dim: DataFrame, version_dim: DataFrame,
           period_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Join project, version and calendar attributes and add the simple derived measures.

    A pivot row appears once per matching lookup combination; unmatched lookups give
    NULLs.
    """
    measures = list(spec.measure_columns.values())
    joined = join_working_days(join_version_attrs(join_project_attrs(pivot, project_dim), version_dim), period_dim)
    return joined.select(
        *WIDE_KEYS,
        *measures,
        *PROJECT_ATTRS.values(),
        *VERSION_ATTRS.values(),
        year_of("period").alias("year"),
        month_of("period").alias("month"),
        "working_days",
        D.margin(F.col("margin_t_m"), F.col("margin_fixed")).alias("margin"),
        D.day_rate(F.col("day_rate_monthly"), F.col("day_rate_annual")).alias("day_rate"),
        D.buy_day_rate(F.col("buy_rate_monthly"), F.col("buy_rate_annual")).alias("buy_day_rate"),
        D.adjusted_days(F.col("billing_mode"), F.col("days_booked"), F.col("t_m_days_produced"), spec)
        .alias("adjusted_days"),
    )


def theoretical_columns(spec: CubeSpec = DEFAULT_SPEC) -> list:
    """Theoretical production, theoretical day rate and monthly utilization of an enriched row."""
    args = (F.col("billing_mode"), F.col("resource"), F.col("t_m_revenue"),
            F.col("adjusted_days"), F.col("day_rate"))
    return [
        D.theoretical_production(*args, spec=spec).alias("theoretical_production"),
        D.theoretical_day_rate(*args, spec=spec).alias("theoretical_day_rate"),
        D.utilization(F.col("days_produced_absences"), F.col("working_days")).alias("utilization"),
    ]


# Rows of one cell and month repeat only when lookup attributes conflict; ordering
# them by those attributes makes every rerun give the same running sums.
TIE_BREAK = ("billing_mode", "is_project", "business_unit", "manager", "client_id", "client_name",
             "project_name", "working_days", "version_year", "version_month", "version_alias",
             "version_current_month", "previous_version", "next_version", "version_type")


def ytd_window():
    """Rows of one cell and year up to the current month."""
    return (
        Window.partitionBy(*CELL, "year")
        .orderBy("period", *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def ytd_columns() -> list:
    """Seven running sums and the year-to-date utilization, all over one shared window.

    Capacity counts only months present for the cell, and absences stay out of the
    numerator, unlike the monthly utilization.
    """
    w = ytd_window()
    cols = [F.sum(c).over(w).alias(f"{c}_ytd") for c in YTD_SOURCES]
    cols.append(
        D.utilization(F.sum("adjusted_days").over(w), F.sum("working_days").over(w)).alias("utilization_ytd")
    )
    return cols


def wide_theoretical(enriched: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    return enriched.select(*WIDE_KEYS, *theoretical_columns(spec))


def wide_ytd(enriched: DataFrame) -> DataFrame:
    return enriched.select(*WIDE_KEYS, *ytd_columns())


def build_wide_cube(cube: DataFrame, project_dim: DataFrame, version_dim: DataFrame,
                    period_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC, in_order: bool = False) -> DataFrame:
    """The 64-column monthly table from the tall cube and three dimensions.

    No leaf filter is applied: stored totals on other axes stay as their own members. With
    `in_order`, each partition holds one version or a few, as a write by version needs them.
    """
    enriched = enrich(wide_pivot(cube, spec, in_order=in_order), project_dim, version_dim, period_dim, spec)
    *sums, utilization_ytd = ytd_columns()
    return enriched.select(*enriched.columns, *sums, *theoretical_columns(spec), utilization_ytd)
