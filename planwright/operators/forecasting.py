"""Reports over the forecast versions: budget, days, accuracy, backlog and staffing.

Versions, org units and holidays are small tables and are broadcast. Cells are summed as far
as a report allows before they are handed to the versions that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.values import add_months_key, is_month, month_of, year_of
from planwright.operators.planning import member_attributes, version_ancestors
from planwright.session import partitions_for
from planwright.spec import AXES, CELL, DEFAULT_SPEC, CubeSpec

# line: budget measure, outcome measure
BUDGET_LINES = {
    "revenue": ("Budget Revenue", "Total Production"),
    "days": ("Budget Days", "Total Days"),
    "tm_revenue": ("Budget T&M Revenue", "T&M Revenue"),
    "tm_days": ("Budget T&M Days", "T&M Days Produced"),
    "fixed_revenue": ("Budget Fixed Revenue", "Fixed Revenue (Cumulative)"),
    "fixed_days": ("Budget Fixed Days", "Fixed Days (Cumulative)"),
}
CUMULATIVE_MEASURES = ("Fixed Revenue (Cumulative)", "Fixed Days (Cumulative)")


def _zero(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0.0))


def forecast_versions(version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """(version, current_month, previous_version) of every Production version; small, so it can be broadcast."""
    attributes = member_attributes(version_dim, "current_month", "previous_version", "version_type")
    return attributes.where((F.col("version_type") == spec.production) & F.col("current_month").isNotNull()).select(
        F.col("member").alias("version"), "current_month", "previous_version"
    )


def booked_on_units(rows: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of a real project and a unit: no all-bookings totals, no consolidated organisations."""
    parents = org_dim.select(F.col("parent_member").alias("_parent")).distinct()
    kept = rows.where((F.col("project") != spec.all_bookings) & F.col("org").isNotNull())
    return kept.join(F.broadcast(parents), F.col("org") == F.col("_parent"), "left_anti")


def budget_variance(cube: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Yearly budget beside outcome per version, org unit and line.

    Months add up to the year; of a cumulative measure the latest month with a value stands
    for the year of each project and person.
    """
    sides = [(label, line, side) for line, pair in BUDGET_LINES.items() for side, label in zip(("budget", "outcome"), pair)]
    lookup = F.create_map(*[x for label, line, side in sides for x in (F.lit(label), F.struct(F.lit(line).alias("line"), F.lit(side).alias("side")))])
    cells = cube.where(is_month("period") & F.col("measure").isin([label for label, _, _ in sides]) & F.col("value_num").isNotNull())
    months = booked_on_units(cells, org_dim).groupBy(*AXES).agg(F.max("value_num").alias("value"))
    years = months.groupBy(*CELL, "measure", year_of("period").alias("year")).agg(
        F.sum("value").alias("added"), F.max_by("value", "period").alias("latest")
    )
    value = F.when(F.col("measure").isin(*CUMULATIVE_MEASURES), F.col("latest")).otherwise(F.col("added"))
    placed = years.select("version", "org", "year", lookup[F.col("measure")].alias("at"), value.alias("value"))
    return (
        placed.groupBy("version", "org", "year", F.col("at.line").alias("line"))
        .agg(*[F.sum(F.when(F.col("at.side") == side, F.col("value"))).alias(side) for side in ("budget", "outcome")])
        .withColumn("variance", _zero("outcome") - _zero("budget"))
        .withColumn("variance_rate", F.when(F.col("budget") != 0, F.col("variance") / F.col("budget")))
    )


def version_sources(version_dim: DataFrame) -> DataFrame:
    """(version, source, first_month, end_month): whose fixed-price days count in which months of a version.

    From its current month on a version has its own. An earlier month comes from the nearest
    predecessor whose current month is not after it. A predecessor that is no Production
    version has none and ends the search.
    """
    attributes = member_attributes(version_dim, "current_month", "previous_version", "version_type")
    own = forecast_versions(version_dim)
    walk = version_ancestors(attributes.withColumnRenamed("member", "child_member"))
    steps = own.select("version", F.col("version").alias("source"), F.lit(0).alias("depth")).unionByName(
        walk.join(own.select("version"), "version", "left_semi").select("version", F.col("ancestor").alias("source"), "depth")
    )
    months = own.select(F.col("version").alias("source"), F.col("current_month").alias("first_month"))
    nearer = Window.partitionBy("version").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        steps.join(months, "source", "left")
        .withColumns({
            "end_month": F.min("first_month").over(nearer),
            "ended": F.max(F.col("first_month").isNull()).over(nearer),
        })
        .where(F.col("first_month").isNotNull() & ~F.coalesce("ended", F.lit(False)))
        .where(F.col("end_month").isNull() | (F.col("first_month") < F.col("end_month")))
        .select("version", "source", "first_month", "end_month")
    )


def days_forecast(cube: DataFrame, project_dim: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Production days per cell and month: time and materials plus fixed price, with year to date, to go and full year.

    Fixed-price days are the month's rise of the cumulative days in the current month, the
    remaining (else consumed) days later, and what an earlier version had before.

    All versions of a project, unit and person meet in one shuffle of the cells, which
    serves every later step.
    """
    labels = {"tm": spec.tm_days, "cumulative": "Fixed Days (Cumulative)", "remaining": "Fixed Days Remaining", "consumed": spec.consumed_days}
    cells = cube.where(is_month("period") & F.col("measure").isin(*labels.values()) & F.col("value_num").isNotNull())
    versions = forecast_versions(version_dim, spec).select(
        F.col("version").alias("_version"), F.col("current_month").alias("current"), add_months_key("current_month", -1).alias("before")
    )
    months = (
        cells.select(*CELL, "period", "measure", "value_num")
        .repartition(partitions_for(cube), "project", "org", "resource")
        .groupBy(*CELL, "period")
        .agg(*[F.max(F.when(F.col("measure") == label, F.col("value_num"))).alias(name) for name, label in labels.items()])
        .join(F.broadcast(versions), F.col("version") == F.col("_version"))
    )
    fixed_price = project_dim.where(F.col("billing_mode") == spec.fixed_price).select(F.col("child_member").alias("project")).distinct()

    now, later = F.col("period") == F.col("current"), F.col("period") > F.col("current")
    fixed = (
        months.join(fixed_price, "project", "left_semi")
        .withColumn("month", F.when(F.col("period") == F.col("before"), F.col("current")).otherwise(F.col("period")))
        .withColumn(
            "fixed",
            F.when(now, F.col("cumulative"))
            .when(F.col("period") == F.col("before"), -F.col("cumulative"))
            .when(later, F.coalesce("remaining", "consumed")),
        )
        .where(F.col("fixed").isNotNull())
        .groupBy(*CELL, "month")
        .agg(F.sum("fixed").alias("fixed"))
        .withColumnRenamed("version", "source")
    )
    inherited = fixed.join(F.broadcast(version_sources(version_dim)), "source").where(
        (F.col("month") >= F.col("first_month")) & (F.col("end_month").isNull() | (F.col("month") < F.col("end_month")))
    )
    none = F.lit(None).cast("double")
    both = months.where(F.col("tm").isNotNull()).select(*CELL, "period", F.col("tm"), none.alias("fixed")).unionByName(
        inherited.select(*CELL, F.col("month").alias("period"), none.alias("tm"), "fixed")
    )
    days = both.groupBy(*CELL, "period").agg(F.max("tm").alias("tm_days"), F.max("fixed").alias("fixed_days"))

    days = days.join(F.broadcast(versions), F.col("version") == F.col("_version")).withColumns(
        {"total_days": _zero("tm_days") + _zero("fixed_days"), "year": year_of("period")}
    )
    year = Window.partitionBy(*CELL, "year").orderBy("period")  # twelve rows at most
    own_year = F.col("year") == year_of("current")
    total = F.sum("total_days")
    return days.select(
        *CELL, "period", "tm_days", "fixed_days", "total_days",
        F.when(own_year, total.over(year.rowsBetween(Window.unboundedPreceding, 0))).otherwise(F.lit(0.0)).alias("ytd"),
        F.when(month_of("period") != "12", _zero(total.over(year.rowsBetween(1, Window.unboundedFollowing)))).alias("to_go"),
        F.when(own_year, total.over(year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("forecast"),
    )


def forecast_accuracy(pivot: DataFrame, version_dim: DataFrame, org_dim: DataFrame) -> DataFrame:
    """How far each unit's revenue forecast missed the later actuals, by months ahead.

    A month's actuals are those of the Production version whose current month it is.
    """
    totals = booked_on_units(pivot, org_dim).groupBy("version", "org", "period").agg(F.sum("t_m_revenue").alias("total"))
    versions = forecast_versions(version_dim)
    actual_of = versions.groupBy(F.col("current_month").alias("period")).agg(F.max("version").alias("actual_version"))
    forecasts = totals.join(F.broadcast(versions), "version").where(F.col("period") > F.col("current_month"))
    forecasts = forecasts.join(F.broadcast(actual_of), "period").select("version", "current_month", "period", "org", "total")
    # every forecast month of every version: bounded by the calendar
    wanted = forecasts.select("version", "current_month", "period").distinct()
    actuals = (
        totals.join(F.broadcast(actual_of), (totals["version"] == F.col("actual_version")) & (totals["period"] == actual_of["period"]))
        .select(totals["period"], "org", "total")
        .join(wanted, "period")
    )
    sides = forecasts.select("*", F.lit(True).alias("ahead")).unionByName(actuals.withColumn("ahead", F.lit(False)))

    def month_number(month: str) -> Column:
        return year_of(month).cast("int") * 12 + month_of(month).cast("int")

    pairs = sides.groupBy("version", "current_month", "period", "org").agg(
        _zero(F.max(F.when(F.col("ahead"), F.col("total")))).alias("forecast"),
        _zero(F.max(F.when(~F.col("ahead"), F.col("total")))).alias("actual"),
    )
    sums = pairs.groupBy("org", (month_number("period") - month_number("current_month")).alias("horizon")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("forecast").alias("forecast"),
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"),
    )
    return sums.select(
        "org", "horizon", "pairs", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("bias"), "abs_error",
        F.when(F.col("actual") != 0, F.col("abs_error") / F.col("actual")).alias("error_rate"),
    )


def project_backlog(pivot: DataFrame, project_dim: DataFrame, version_dim: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Work still to deliver per forecast and project, its change since the previous forecast, and the part planned too late."""
    left = ["t_m_revenue_remaining", "fixed_revenue_remaining", "t_m_days_remaining", "fixed_days_remaining"]
    months = (
        booked_on_units(pivot, org_dim)
        .where(F.coalesce(*left).isNotNull())
        .groupBy("version", "project", "period")
        .agg(F.sum(_zero(left[0]) + _zero(left[1])).alias("revenue"), F.sum(_zero(left[2]) + _zero(left[3])).alias("days"))
    )
    versions = forecast_versions(version_dim)
    current = versions.select(F.col("version").alias("source"), F.col("version").alias("forecast"), "current_month", F.lit(True).alias("own"))
    previous = versions.select(F.col("previous_version").alias("source"), F.col("version").alias("forecast"), "current_month", F.lit(False).alias("own"))
    seen = months.join(F.broadcast(current.unionByName(previous)), F.col("version") == F.col("source")).where(
        F.col("period") > F.col("current_month")
    )
    projects = member_attributes(project_dim, "client_name", "end_date")
    end_month = F.when(F.col("end_date") != "", F.substring("end_date", 1, 7))
    rows = seen.join(projects, F.col("project") == F.col("member"), "left")

    def total(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0.0)))

    sums = rows.groupBy(F.col("forecast").alias("version"), "project").agg(
        F.max("client_name").alias("client_name"),
        total(F.col("own"), "revenue").alias("remaining_revenue"),
        total(F.col("own"), "days").alias("remaining_days"),
        total(~F.col("own"), "revenue").alias("previous_revenue"),
        total(F.col("own") & (F.col("period") > end_month), "revenue").alias("late_revenue"),
    )
    return sums.select(
        "version", "project", "client_name", "remaining_revenue", "remaining_days", "previous_revenue",
        (F.col("remaining_revenue") - F.col("previous_revenue")).alias("change"), "late_revenue",
    )


def person_load(pivot: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """(version, resource, period, booked, absent): days on projects and days away, where there are any."""
    booked = F.when(~F.col("project").eqNullSafe(spec.leave), F.col("days_booked"))
    absent = F.when(F.col("project") == spec.leave, F.col("absence_days"))
    return (
        booked_on_units(pivot, org_dim, spec)
        .groupBy("version", "resource", "period")
        .agg(F.sum(booked).alias("booked"), F.sum(absent).alias("absent"))
        .where(F.coalesce("booked", "absent").isNotNull())
    )


def people_with_country(resource_dim: DataFrame, org_dim: DataFrame) -> DataFrame:
    """(resource, start_date, end_date, org_unit, country) of everyone with a start date; end_date is NULL if open."""
    units = member_attributes(org_dim, "country").withColumnRenamed("member", "unit")
    return (
        member_attributes(resource_dim, "start_date", "end_date", "org_unit")
        .where(F.col("start_date") != "")
        .join(F.broadcast(units), F.col("org_unit") == F.col("unit"), "left")
        .select(
            F.col("member").alias("resource"), "start_date", F.when(F.col("end_date") != "", F.col("end_date")).alias("end_date"),
            "org_unit", "country",
        )
    )


def with_capacity(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the working days of `period` between start_date and end_date, without the country's holidays."""
    free = holidays.groupBy("country", F.date_format("holiday_date", "yyyy-MM").alias("period")).agg(
        F.collect_set(F.col("holiday_date").cast("date")).alias("free")
    )
    first = F.try_to_date(F.concat("period", F.lit("-01")))
    works = F.filter(
        F.sequence(first, F.last_day(first)),
        lambda day: (F.weekday(day) < 5)
        & (day >= F.try_to_date("start_date"))
        & (F.col("end_date").isNull() | (day <= F.try_to_date("end_date")))
        & ~F.coalesce(F.array_contains("free", day), F.lit(False)),
    )
    capacity = F.when(first.isNotNull(), F.size(works)).otherwise(F.lit(0))
    return rows.join(F.broadcast(free), ["country", "period"], "left").withColumn("capacity", capacity).drop("free")


def months_of_people(months: DataFrame, resource_dim: DataFrame, org_dim: DataFrame, holidays: DataFrame) -> DataFrame:
    """(version, org, period, resource, capacity): everyone of the unit for every (version, org, period) asked for."""
    people = people_with_country(resource_dim, org_dim)
    capacity = with_capacity(months.select("org", "period").distinct().join(people, F.col("org") == F.col("org_unit")), holidays)
    return months.join(capacity.select("org", "period", "resource", "capacity"), ["org", "period"])


def staffing_load(
    pivot: DataFrame, resource_dim: DataFrame, org_dim: DataFrame, holidays: DataFrame, spec: CubeSpec = DEFAULT_SPEC
) -> DataFrame:
    """Booked and absent days of each person and month against the working days they have."""
    rows = person_load(pivot, org_dim, spec).join(people_with_country(resource_dim, org_dim), "resource")
    return with_capacity(rows, holidays).select(
        "version", "resource", "period", _zero("booked").alias("booked"), _zero("absent").alias("absent"), "capacity"
    ).withColumn("overbooked", F.greatest(F.col("booked") + F.col("absent") - F.col("capacity"), F.lit(0.0)))


def member_total_drift(
    cube: DataFrame, measures: DataFrame, org_links: DataFrame, org_dim: DataFrame, bookings: DataFrame, spec: CubeSpec = DEFAULT_SPEC
) -> DataFrame:
    """Stored company and all-bookings totals beside the sum of the leaf cells below them.

    `measures` lists the additive measures, `org_links` has (node, leaf) and `bookings` the leaf
    members below the all-bookings project. Each cell is handed to the totals it belongs to,
    where one aggregation meets the stored value. A total and its leaves agree in version,
    resource, month and measure, so one shuffle by these brings them together.
    """
    additive = cube.join(F.broadcast(measures.select("measure").distinct()), "measure", "left_semi")
    shared = ["version", "resource", "period", "measure"]
    cells = additive.select(*AXES, "value_num").repartition(partitions_for(cube), *shared)
    cells = cells.groupBy(*AXES).agg(F.max("value_num").alias("value"))
    # cells only go to organisations that have stored totals at all
    holders = additive.join(F.broadcast(org_links.select(F.col("node").alias("org")).distinct()), "org", "left_semi").select("org").distinct()
    links = org_links.join(F.broadcast(holders), F.col("node") == F.col("org"), "left_semi")
    above = links.groupBy(F.col("leaf").alias("_leaf")).agg(F.collect_set("node").alias("nodes"))
    parents = org_dim.where(F.col("parent_member") != "").select(F.col("parent_member").alias("_total")).distinct()
    leaf_projects = bookings.select(F.col("member").alias("_booking")).distinct()
    marked = (
        cells.join(F.broadcast(above), F.col("org") == F.col("_leaf"), "left")
        .join(F.broadcast(parents), F.col("org") == F.col("_total"), "left")
        # a list of member names is small beside the cells, which then need no further shuffle
        .join(F.broadcast(leaf_projects), F.col("project") == F.col("_booking"), "left")
    )

    def part(axis: str, project: Column, org: Column, stored: bool) -> Column:
        return F.struct(F.lit(axis).alias("axis"), project.alias("project"), org.alias("org"), F.lit(stored).alias("is_stored"))

    everything = F.lit(spec.all_bookings)
    single = F.array(
        F.when(F.col("_total").isNotNull(), part("org", F.col("project"), F.col("org"), True)),
        F.when(F.col("project") == everything, part("project", F.col("project"), F.col("org"), True)),
        F.when(F.col("_booking").isNotNull(), part("project", everything, F.col("org"), False)),
    )
    below = F.transform(F.coalesce("nodes", F.array().cast("array<string>")), lambda node: part("org", F.col("project"), node, False))
    keys = ["axis", "version", "project", "org", "resource", "period", "measure"]
    sent = marked.select("version", "resource", "period", "measure", "value", F.explode(F.concat(single, below)).alias("at")).where("at IS NOT NULL")
    own = F.when(~F.col("is_stored"), F.col("value"))
    totals = (
        sent.select("at.*", "version", "resource", "period", "measure", "value")
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("is_stored"), F.col("value"))).alias("stored"),
            F.count(own).alias("leaves"),
            F.sum(own).alias("leaf_sum"),
            F.max("is_stored").alias("has_total"),
        )
    )
    return totals.where("has_total").drop("has_total").withColumn("drift", _zero("stored") - _zero("leaf_sum"))
