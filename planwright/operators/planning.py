"""Planning rules of the forecast cube, each a separate output that never alters the monthly table.

Versions form a chain through `previous_version`. The version list is bounded by the
calendar (one Production version per month plus a few simulations), so every
version-level lookup is broadcast; facts are joined only on full cell keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.values import add_months_key, is_month, month_key, month_of, year_of
from planwright.session import cut_lineage
from planwright.spec import CELL, DEFAULT_SPEC, CubeSpec



def _null() -> Column:
    return F.lit(None).cast("double")


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


# ---------------------------------------------------------------- versions


def member_attributes(dim: DataFrame, *columns: str) -> DataFrame:
    """One row per member with the greatest non-NULL value of each attribute over its edges."""
    return dim.groupBy(F.col("child_member").alias("member")).agg(*[F.max(c).alias(c) for c in columns])


def version_attributes(version_dim: DataFrame) -> DataFrame:
    """(version, current_month, previous_version, version_type), one row per version even where its edges disagree."""
    attributes = member_attributes(version_dim, "current_month", "previous_version", "version_type")
    return attributes.withColumnRenamed("member", "version")


def production_versions(version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """(version, current_month) of Production versions, broadcast-ready."""
    return version_attributes(version_dim).filter(F.col("version_type") == spec.production).select("version", "current_month")


def version_ancestors(version_dim: DataFrame) -> DataFrame:
    """(version, ancestor, depth) for every version reached by walking `previous_version`.

    Pointer doubling: each round joins the pairs with themselves, so a chain of n
    versions takes about log2(n) rounds. Pairs are distinct, so a loop in the
    pointers ends the walk instead of running forever.
    """
    attrs = version_attributes(version_dim)
    step = (
        attrs.filter(F.col("previous_version").isNotNull() & (F.col("previous_version") != ""))
        .select("version", F.col("previous_version").alias("ancestor"), F.lit(1).alias("depth"))
        .distinct()
    )
    pairs = cut_lineage(step)
    size = pairs.count()
    while True:
        a, b = pairs.alias("a"), pairs.alias("b")
        longer = a.join(b, F.col("a.ancestor") == F.col("b.version")).select(
            F.col("a.version"), F.col("b.ancestor"), (F.col("a.depth") + F.col("b.depth")).alias("depth")
        )
        grown = cut_lineage(
            pairs.unionByName(longer).groupBy("version", "ancestor").agg(F.min("depth").alias("depth"))
        )
        new_size = grown.count()
        pairs = grown
        if new_size == size:
            return pairs
        size = new_size


def version_chain(cube: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Year, month, kind, current month and neighbours of every well-formed version code in the facts.

    The distinct codes are few (one Production version per month), so one ordered
    window over them is bounded by the calendar, not by the facts.
    """
    pattern = r"^FC_([0-9]{4})_([0-9]{2})(_SIM_([0-9]{2}))?\z"
    codes = (
        cube.select(F.col("version_code").alias("version"))
        .filter(F.col("version").rlike(pattern))
        .distinct()
        .select(
            "version",
            F.regexp_extract("version", pattern, 1).alias("year"),
            F.regexp_extract("version", pattern, 2).alias("month"),
            F.when(F.regexp_extract("version", pattern, 3) == "", F.lit(spec.production))
            .otherwise(F.lit(spec.simulation))
            .alias("kind"),
        )
        .withColumn("current_month", F.concat_ws("-", "year", "month"))
    )
    is_prod = F.col("kind") == spec.production
    order = Window.orderBy(
        "current_month", F.when(is_prod, F.lit(1)).otherwise(F.lit(0)), "version"
    )
    prod_code = F.when(is_prod, F.col("version"))
    before = F.last(prod_code, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(prod_code, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    return codes.select(
        "version", "year", "month", "current_month", "kind",
        before.alias("previous_version"),
        F.when(is_prod, after).alias("next_version"),
    )


# ---------------------------------------------------------------- monthly values


def monthly_values(cube: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Largest value per cell and month for each measure label -> output column."""
    cells = cube.filter(is_month("period") & F.col("measure").isin(*measures))
    return cells.groupBy(*CELL, "period").agg(
        *[F.max(F.when(F.col("measure") == label, F.col("value_num"))).alias(name) for label, name in measures.items()],
        *[F.max(F.col("measure") == label).alias(f"has_{name}") for label, name in measures.items()],
    )


# ---------------------------------------------------------------- fixed price


def fixed_price_inputs(cube: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly values of the three fixed-price measures per cell, in one aggregate.

    The three rules read this same table, so a job running all of them scans and
    shuffles the cube once (Spark reuses the identical exchange).
    """
    return monthly_values(cube, {spec.fixed_cumulative: "_cumulative", spec.fixed_remaining: "_remaining",
                                 spec.consumed_value: "_consumed"})


def fixed_past(cube: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Months before a version's current month keep the value of an earlier version.

    Walking back from the version's predecessor, the source is the first version
    whose current month is not after the month (the month was current or future
    there), or the oldest version reached.
    """
    vals = (
        fixed_price_inputs(cube, spec).filter("has__cumulative")
        .select(*CELL, "period", F.col("_cumulative").alias("value"))
    )
    prod = F.broadcast(production_versions(version_dim, spec).withColumnRenamed("current_month", "_c"))
    coords = vals.join(prod, "version").filter(F.col("period") < F.col("_c")).drop("_c")
    chain = version_ancestors(version_dim)
    attrs = version_attributes(version_dim).select(F.col("version").alias("ancestor"), F.col("current_month").alias("_acm"))
    months = coords.select("version", "period").distinct()
    links = months.join(F.broadcast(chain), "version").join(F.broadcast(attrs), "ancestor", "left")
    pick = links.groupBy("version", "period").agg(
        F.min(F.when(F.col("_acm") <= F.col("period"), F.struct("depth", "ancestor"))).alias("_ok"),
        F.max(F.struct("depth", "ancestor")).alias("_last"),
    ).select("version", "period", F.coalesce(F.col("_ok.ancestor"), F.col("_last.ancestor")).alias("source_version"))
    mapped = coords.select("version", "project", "org", "resource", "period").join(
        F.broadcast(pick), ["version", "period"], "left"
    )
    source = vals.select(
        F.col("version").alias("_sv"), F.col("project").alias("_sp"), F.col("org").alias("_so"),
        F.col("resource").alias("_sr"), F.col("period").alias("_st"), F.col("value").alias("_value"),
    )
    joined = mapped.join(
        source,
        (F.col("source_version") == F.col("_sv")) & F.col("project").eqNullSafe(F.col("_sp"))
        & F.col("org").eqNullSafe(F.col("_so")) & F.col("resource").eqNullSafe(F.col("_sr"))
        & (F.col("period") == F.col("_st")),
        "left",
    )
    return joined.select(*CELL, "period", "source_version", F.col("_value").alias("value"))


def fixed_current(cube: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """The current month's output: this month's cumulative minus the previous calendar month's."""
    vals = (
        fixed_price_inputs(cube, spec).filter("has__cumulative")
        .select(*CELL, "period", F.col("_cumulative").alias("value"))
    )
    prod = F.broadcast(
        production_versions(version_dim, spec).select("version", F.col("current_month").alias("_c"))
        .withColumn("_prev", add_months_key(F.col("_c"), -1))
    )
    near = vals.join(prod, "version").filter((F.col("period") == F.col("_c")) | (F.col("period") == F.col("_prev")))
    return near.groupBy(*CELL, "_c").agg(
        F.sum(F.when(F.col("period") == F.col("_c"), F.col("value"))).alias("_now"),
        F.sum(F.when(F.col("period") == F.col("_prev"), F.col("value"))).alias("_before"),
    ).select(*CELL, F.col("_c").alias("period"), (_z(F.col("_now")) - _z(F.col("_before"))).alias("value"))


def fixed_future(cube: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Later months: the remaining budget, or failing that the value of consumed days."""
    vals = fixed_price_inputs(cube, spec)
    prod = F.broadcast(production_versions(version_dim, spec).withColumnRenamed("current_month", "_c"))
    later = vals.join(prod, "version").filter(F.col("period") > F.col("_c"))
    return later.select(*CELL, "period", F.coalesce("_remaining", "_consumed").alias("value")).filter(
        F.col("value").isNotNull()
    )


def fixed_price_production(cube: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly fixed-price output: frozen past, differenced current month, projected future."""
    cols = [*CELL, "period", "rule", "value"]
    past = fixed_past(cube, version_dim, spec).withColumn("rule", F.lit("past")).select(*cols)
    current = fixed_current(cube, version_dim, spec).withColumn("rule", F.lit("current")).select(*cols)
    future = fixed_future(cube, version_dim, spec).withColumn("rule", F.lit("future")).select(*cols)
    return past.unionByName(current).unionByName(future)


def allocate_to_children(cube: DataFrame, project_dim: DataFrame, version_dim: DataFrame,
                         spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Split a parent project's remaining fixed revenue equally among sub-projects still running.

    A child runs for a version when its end date is '' or its month is not before the
    version's current month. Parents without a running child keep their value.
    """
    projects = project_dim.filter(F.col("is_project") == "1").select(F.col("child_member").alias("parent_project")).distinct()
    sub_edges = project_dim.join(
        projects, project_dim["parent_member"] == projects["parent_project"], "left_semi"
    )
    children = sub_edges.groupBy(F.col("parent_member").alias("_kid_parent"), F.col("child_member").alias("child")).agg(
        F.max(F.col("end_date") == "").alias("_open"),
        F.max(F.when(F.col("end_date") != "", F.substring("end_date", 1, 7))).alias("_end_month"),
    )
    parents = sub_edges.select(F.col("parent_member").alias("parent_project")).distinct()
    vals = monthly_values(cube, {spec.fixed_remaining: "value"}).filter("has_value").drop("has_value")
    prod = F.broadcast(production_versions(version_dim, spec).withColumnRenamed("current_month", "_c"))
    facts = vals.join(prod, "version").join(
        parents, vals["project"] == parents["parent_project"], "left_semi"
    )
    kids = children
    joined = facts.join(
        kids,
        (facts["project"] == kids["_kid_parent"])
        & (kids["_open"] | (kids["_end_month"] >= facts["_c"])),
        "left",
    )
    share = Window.partitionBy(facts["version"], facts["period"], facts["org"], facts["resource"], facts["project"])
    active = F.count(kids["child"]).over(share)
    return joined.select(
        facts["version"], facts["period"], facts["org"], facts["resource"],
        F.coalesce(kids["child"], facts["project"]).alias("project"),
        facts["project"].alias("parent_project"),
        F.when(active > 0, facts["value"] / active).otherwise(facts["value"]).alias("value"),
    )


def fixed_cumulative(wide: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Running theoretical output per cell within each year, shown on fixed-price rows; NULL for other modes.

    The sum runs over every row of the cell and year, in the monthly table's
    deterministic row order.
    """
    from planwright.operators.wide import ytd_window

    fixed = F.col("billing_mode") == spec.fixed_price
    running = F.sum("theoretical_production").over(ytd_window())
    return wide.select(*CELL, "period", F.when(fixed, running).alias("fixed_cumulative"))


def total_production(wide: DataFrame, fixed: DataFrame) -> DataFrame:
    """T&M revenue plus fixed-price output per cell and month, NULL counted as 0.

    One aggregation over both inputs replaces a full outer join and matches NULL keys.
    """
    keys = [*CELL, "period"]
    tm = wide.select(*keys, F.col("t_m_revenue").alias("tm"), _null().alias("fixed"))
    fx = fixed.select(*keys, _null().alias("tm"), F.col("value").alias("fixed"))
    return (
        tm.unionByName(fx)
        .groupBy(*keys)
        .agg(F.sum("tm").alias("tm"), F.sum("fixed").alias("fixed"))
        .withColumn("total", _z(F.col("tm")) + _z(F.col("fixed")))
    )


# ---------------------------------------------------------------- cumulative and year views


def cumulative_alias(cube: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Each month's value beside the stored `<month>_YTD` cell of the same cell and measure.

    Month cells and cumulative cells are grouped together on the month code, so no
    join is needed; months without a cell give no row.
    """
    cells = cube.filter(F.col("measure").isin(*measures))
    month_cell = is_month("period")
    ytd_cell = (F.length("period") == 11) & F.col("period").endswith("_YTD")
    keyed = cells.filter(month_cell | ytd_cell).withColumn(
        "_month", F.when(month_cell, F.col("period")).otherwise(F.substring("period", 1, 7))
    )
    return keyed.groupBy(*CELL, F.col("_month").alias("period"), "measure").agg(
        F.max(F.when(month_cell, F.col("value_num"))).alias("value"),
        F.max(F.when(~month_cell, F.col("value_num"))).alias("cumulative"),
        F.max(month_cell).alias("_has_month"),
    ).filter("_has_month").drop("_has_month")


def _cell_year_window():
    return Window.partitionBy(*CELL, "year").orderBy("period")


def ytd_in_version_year(pivot: DataFrame, version_dim: DataFrame) -> DataFrame:
    """Year-to-date revenue only within the version's own year; other years give 0."""
    # one year per version, so each input row gives one output row even when a
    # version's edges disagree (or one of them lacks its current month)
    versions = F.broadcast(
        version_dim.groupBy(F.col("child_member").alias("version")).agg(
            F.max(F.substring("current_month", 1, 4)).alias("_vy")
        )
    )
    rows = pivot.join(versions, "version").withColumn("year", year_of("period"))
    running = F.sum(_z(F.col("t_m_revenue"))).over(
        _cell_year_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(*CELL, "period", F.when(F.col("year") == F.col("_vy"), running).otherwise(F.lit(0.0)).alias("ytd"))


def year_to_go(pivot: DataFrame) -> DataFrame:
    """Revenue still to come in the rest of the year after each month; NULL in December."""
    rows = pivot.withColumn("year", year_of("period"))
    later = F.sum(_z(F.col("t_m_revenue"))).over(_cell_year_window().rowsBetween(1, Window.unboundedFollowing))
    return rows.select(
        *CELL, "period", F.when(month_of("period") == "12", _null()).otherwise(_z(later)).alias("year_to_go")
    )


def annual_forecast(pivot: DataFrame, version_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Each Production version's own-year forecast: actuals to its current month plus later months."""
    prod = F.broadcast(
        production_versions(version_dim, spec).select(
            "version", F.col("current_month").alias("_c"), F.substring("current_month", 1, 4).alias("year")
        )
    )
    rows = pivot.join(prod, "version").filter(year_of("period") == F.col("year"))
    v = _z(F.col("t_m_revenue"))
    return (
        rows.groupBy(*CELL, "year")
        .agg(
            F.sum(F.when(F.col("period") <= F.col("_c"), v).otherwise(F.lit(0.0))).alias("ytd"),
            F.sum(F.when(F.col("period") > F.col("_c"), v).otherwise(F.lit(0.0))).alias("ytg"),
        )
        .withColumn("forecast", F.col("ytd") + F.col("ytg"))
    )


def annual_forecast_by_unit(forecast: DataFrame) -> DataFrame:
    """Annual forecasts summed per version and organisation unit."""
    return forecast.groupBy("version", "org").agg(
        F.first("year").alias("year"),
        F.sum("ytd").alias("ytd"),
        F.sum("ytg").alias("ytg"),
        F.sum("forecast").alias("forecast"),
    )


def day_rate_december(pivot: DataFrame) -> DataFrame:
    """Monthly rate, otherwise December's annual rate of the same cell and year."""
    rows = pivot.withColumn("year", year_of("period"))
    w = Window.partitionBy(*CELL, "year")
    dec = month_of("period") == "12"
    return rows.select(
        *CELL, "period",
        F.coalesce(F.col("day_rate_monthly"), F.max(F.when(dec, F.col("day_rate_annual"))).over(w)).alias("rate"),
        F.coalesce(F.col("buy_rate_monthly"), F.max(F.when(dec, F.col("buy_rate_annual"))).over(w)).alias("buy_rate"),
    )


# ---------------------------------------------------------------- overflow


def fixed_price_projects(project_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Projects whose billing mode is fixed price on at least one edge."""
    return (
        project_dim.filter(F.col("billing_mode") == spec.fixed_price)
        .select(F.col("child_member").alias("_fixed_project"))
        .distinct()
    )


def overflow_days(cube: DataFrame, project_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Produced days of a fixed-price project month that no named person booked."""
    fixed = fixed_price_projects(project_dim, spec)
    cells = cube.join(fixed, cube["project"] == fixed["_fixed_project"], "left_semi")
    vals = monthly_values(cells, {spec.total_days: "_produced", spec.booked_days: "_booked"})
    named = F.col("resource") != spec.overflow
    out = vals.groupBy("version", "project", "org", "period").agg(
        F.sum("_produced").alias("produced"),
        F.sum(F.when(named, F.col("_booked"))).alias("booked"),
        F.max(F.col("has__produced") | (named & F.col("has__booked"))).alias("_either"),
    ).filter("_either")
    return out.select(
        "version", "project", "org", "period",
        _z(F.col("produced")).alias("produced"),
        _z(F.col("booked")).alias("booked"),
        (_z(F.col("produced")) - _z(F.col("booked"))).alias("overflow_days"),
    )


def overflow_production(cube: DataFrame, wide: DataFrame, project_dim: DataFrame,
                        spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Production of a fixed-price project month not explained by named people's theoretical output.

    Also returns `stored_overflow`, the overflow resource's own theoretical output, so
    a reconciliation needs no second pass.
    """
    keys = ["version", "project", "org", "period"]
    fixed = fixed_price_projects(project_dim, spec)
    cells = cube.join(fixed, cube["project"] == fixed["_fixed_project"], "left_semi")
    totals = monthly_values(cells, {spec.total_production: "_total"}).select(
        *keys, F.col("_total"), _null().alias("_named"), _null().alias("_stored"),
        F.col("has__total").alias("_seen"),
    )
    rows = wide.join(fixed, wide["project"] == fixed["_fixed_project"], "left_semi")
    theo = F.col("theoretical_production")
    named_rows = rows.select(
        *keys, _null().alias("_total"),
        F.when(F.col("resource") != spec.overflow, theo).alias("_named"),
        F.when(F.col("resource") == spec.overflow, theo).alias("_stored"),
        (F.col("resource") != spec.overflow).alias("_seen"),
    )
    agg = totals.unionByName(named_rows).groupBy(*keys).agg(
        F.sum("_total").alias("total"), F.sum("_named").alias("named"), F.sum("_stored").alias("stored_overflow"),
        F.max(F.coalesce(F.col("_seen"), F.lit(False))).alias("_either"),
    ).filter("_either")
    return agg.select(
        *keys, _z(F.col("total")).alias("total"), _z(F.col("named")).alias("named"),
        (_z(F.col("total")) - _z(F.col("named"))).alias("overflow_production"),
        "stored_overflow",
    )


def overflow_reconciliation(production: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Check named output plus overflow against total production for every fixed-price project month."""
    return production.select(
        "version", "project", "org", "period", "total", "named",
        F.col("overflow_production").alias("computed_overflow"),
        "stored_overflow",
        (F.abs(F.col("named") + F.col("overflow_production") - F.col("total")) <= tolerance).alias("balanced"),
    )


# ---------------------------------------------------------------- people and capacity


def month_calendar(first_month: str, last_month: str) -> Column:
    """Array of first-of-month dates from `first_month` to `last_month` ('YYYY-MM')."""
    return F.sequence(
        F.to_date(F.lit(f"{first_month}-01")), F.to_date(F.lit(f"{last_month}-01")), F.expr("interval 1 month")
    )


def presence(cube: DataFrame, resource_dim: DataFrame, version: str, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """1 for each month a person's employment overlaps, else the stored presence value, else 0.

    Each person's employment spans are expanded over the fixed calendar with a
    generator (at most one row per calendar month), never with a join.
    """
    spans = (
        resource_dim.filter(F.col("start_date").isNotNull() & (F.col("start_date") != ""))
        .select(F.col("child_member").alias("resource"), "start_date", "end_date")
        .distinct()
        .withColumn("_start", F.try_to_date("start_date"))
        .withColumn("_end", F.when(F.col("end_date") != "", F.try_to_date("end_date")))
        .withColumn("_first", F.explode(month_calendar(spec.first_month, spec.last_month)))
    )
    overlaps = (F.col("_start") <= F.last_day("_first")) & (
        (F.col("end_date") == "") | (F.col("_end") >= F.col("_first"))
    )
    months = spans.groupBy("resource", month_key(F.col("_first")).alias("period")).agg(
        F.max(F.coalesce(overlaps, F.lit(False))).alias("_in_post")
    )
    stored = (
        cube.filter((F.col("measure") == spec.presence) & (F.col("version") == version) & is_month("period"))
        .groupBy("resource", "period")
        .agg(F.max("value_num").alias("_stored"))
    )
    joined = months.join(stored, ["resource", "period"], "left")
    return joined.select(
        "resource", "period",
        F.when(F.col("_in_post"), F.lit(1.0)).otherwise(_z(F.col("_stored"))).alias("presence"),
    )


def days_and_absences(wide: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Leave absences plus the all-bookings adjusted days, per version, person and month."""
    rows = wide.filter(F.col("project").isin(spec.leave, spec.all_bookings))
    out = rows.groupBy("version", "resource", "period").agg(
        F.sum(F.when(F.col("project") == spec.leave, F.col("absence_days"))).alias("absences"),
        F.sum(F.when(F.col("project") == spec.all_bookings, F.col("adjusted_days"))).alias("worked"),
    )
    return out.select(
        "version", "resource", "period", _z(F.col("absences")).alias("absences"), _z(F.col("worked")).alias("worked"),
        (_z(F.col("absences")) + _z(F.col("worked"))).alias("days_and_absences"),
    )


def month_capacity(period_dim: DataFrame) -> DataFrame:
    """Largest working days per month member."""
    return (
        period_dim.filter(F.col("working_days").isNotNull())
        .groupBy(F.col("child_member").alias("period"))
        .agg(F.max("working_days").alias("working"))
    )


def title_day_rates(resource_dim: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Day rate of each person's job title in one currency (the largest if titles differ)."""
    titles = resource_dim.select(F.col("child_member").alias("resource"), "job_title").distinct()
    card = F.broadcast(rates.filter(F.col("currency") == currency).select("job_title", "day_rate"))
    return titles.join(card, "job_title").groupBy("resource").agg(F.max("day_rate").alias("rate"))


def production_potential(used: DataFrame, present: DataFrame, period_dim: DataFrame, resource_dim: DataFrame,
                         rates: DataFrame, currency: str = "EUR") -> DataFrame:
    """Unused capacity of each person and month valued at the job title's day rate.

    max(0, working days - used days) x rate x presence; NULL when any factor is missing.
    """
    capacity = F.broadcast(month_capacity(period_dim))
    rate = title_day_rates(resource_dim, rates, currency)
    rows = used.join(capacity, "period", "left").join(rate, "resource", "left").join(present, ["resource", "period"], "left")
    missing = F.col("working").isNull() | F.col("rate").isNull() | F.col("presence").isNull()
    idle = F.greatest(F.lit(0.0), F.col("working") - F.col("days_and_absences"))
    return rows.select(
        "resource", "period", "working", "rate", "presence",
        F.when(missing, _null()).otherwise(idle * F.col("rate") * F.col("presence")).alias("potential"),
    )


def capacity_bench(potential: DataFrame, resource_dim: DataFrame) -> DataFrame:
    """Unused capacity value and idle people per organisation unit and month."""
    units = resource_dim.select(F.col("child_member").alias("resource"), "org_unit").distinct()
    rows = potential.join(units, "resource")
    return rows.groupBy("org_unit", "period").agg(
        F.sum("potential").alias("potential"),
        F.count_distinct(F.when(F.col("potential") > 0, F.col("resource"))).alias("idle_people"),
    )


def value_days(wide: DataFrame) -> DataFrame:
    """Sold days into revenue, bought days into direct cost, margin as revenue minus that cost."""
    cost = F.col("days_bought") * F.col("buy_day_rate")
    return wide.select(
        *CELL, "period",
        (F.col("days_sold") * F.col("day_rate")).alias("revenue"),
        cost.alias("cost"),
        (_z(F.col("t_m_revenue")) - _z(cost)).alias("direct_margin"),
    )


# ---------------------------------------------------------------- team figures


def annual_total(wide: DataFrame) -> DataFrame:
    """Months of a year summed per cell within one version."""
    return wide.groupBy(*CELL, "year").agg(
        F.sum("t_m_revenue").alias("t_m_revenue"),
        F.sum("days_booked").alias("days_booked"),
        F.sum("adjusted_days").alias("adjusted_days"),
        F.sum("working_days").alias("working_days"),
        F.count(F.lit(1)).alias("months"),
    )


def team_day_rate(wide: DataFrame) -> DataFrame:
    """Total revenue over total days per version, org and year; never an average of rates."""
    out = wide.groupBy("version", "org", "year").agg(
        F.sum("t_m_revenue").alias("revenue"), F.sum("t_m_days_produced").alias("days")
    )
    return out.withColumn("day_rate", F.when(F.col("days") != 0, F.try_divide(F.col("revenue"), F.col("days"))))


def team_utilization(wide: DataFrame) -> DataFrame:
    """Adjusted days over capacity, each person's month of capacity counted once.

    The first aggregate collapses a person's projects within a month, the second
    sums those months per team: both are partial aggregations, skew-safe.
    """
    per_month = wide.groupBy("version", "org", "year", "resource", "period").agg(
        F.sum("adjusted_days").alias("_used"), F.max("working_days").alias("_capacity")
    )
    out = per_month.groupBy("version", "org", "year").agg(
        F.sum("_used").alias("used"), F.sum("_capacity").alias("capacity")
    )
    return out.withColumn(
        "utilization", F.when(F.col("capacity") != 0, F.try_divide(F.col("used"), F.col("capacity")))
    )


def compare_versions(pivot: DataFrame, version_dim: DataFrame, column: str = "t_m_revenue") -> DataFrame:
    """Each version's monthly values beside its predecessor's, cell by cell, with the revision.

    Every row is emitted once as the current side of its own version and once as the
    previous side of each version that follows it; one aggregation then matches the
    two sides with NULL keys equal, replacing a full outer join.
    """
    links = F.broadcast(
        version_dim.filter(F.col("previous_version").isNotNull() & (F.col("previous_version") != ""))
        .select(F.col("child_member").alias("_v"), F.col("previous_version").alias("_p"))
        .distinct()
    )
    keys = ["period", "project", "org", "resource"]
    rows = pivot.select("version", *keys, F.col(column).alias("_x"))
    current = rows.join(links, rows["version"] == links["_v"]).select(
        F.col("_v").alias("version"), F.col("_p").alias("previous_version"), *keys,
        F.col("_x").alias("value"), _null().alias("previous_value"),
    )
    previous = rows.join(links, rows["version"] == links["_p"]).select(
        F.col("_v").alias("version"), F.col("_p").alias("previous_version"), *keys,
        _null().alias("value"), F.col("_x").alias("previous_value"),
    )
    both = current.unionByName(previous).groupBy("version", "previous_version", *keys).agg(
        F.max("value").alias("value"), F.max("previous_value").alias("previous_value")
    )
    return both.withColumn("revision", _z(F.col("value")) - _z(F.col("previous_value")))


def compare_versions_from_cells(cube: DataFrame, version_dim: DataFrame, measure: str) -> DataFrame:
    """`compare_versions` of one measure computed straight from the monthly cells.

    Each monthly cell is emitted as the current side of its version and as the
    previous side of every version that follows it (a broadcast of the bounded
    version links), then a single aggregation keyed by version and cell gives both
    values; a key exists when any monthly cell exists, as in the pivot. One shuffle
    instead of the pivot's plus the matching one.
    """
    links = version_dim.filter(F.col("previous_version").isNotNull() & (F.col("previous_version") != "")).select(
        F.col("child_member").alias("_v"), F.col("previous_version").alias("_p")
    ).distinct()
    roles = links.select(F.col("_v").alias("_src"), "_v", "_p", F.lit(True).alias("_cur")).unionByName(
        links.select(F.col("_p").alias("_src"), "_v", "_p", F.lit(False).alias("_cur"))
    )
    cells = cube.filter(is_month("period"))
    keyed = cells.join(F.broadcast(roles), cells["version"] == F.col("_src"))
    value = F.when(F.col("measure") == measure, F.col("value_num"))
    keys = ["period", "project", "org", "resource"]
    both = keyed.groupBy(F.col("_v").alias("version"), F.col("_p").alias("previous_version"), *keys).agg(
        F.max(F.when(F.col("_cur"), value)).alias("value"),
        F.max(F.when(~F.col("_cur"), value)).alias("previous_value"),
    )
    return both.withColumn("revision", _z(F.col("value")) - _z(F.col("previous_value")))


def version_revision_by_unit(wide: DataFrame, version_dim: DataFrame) -> DataFrame:
    """Per version, org unit and month: revenue and adjusted days beside the predecessor's, with changes.

    The monthly table is summed per version, org and month first (map-side), then each
    sum is emitted for its own version and for every version that follows it, and
    one aggregation lines the two sides up with NULL keys equal.
    """
    links = version_dim.filter(F.col("previous_version").isNotNull() & (F.col("previous_version") != "")).select(
        F.col("child_member").alias("_v"), F.col("previous_version").alias("_p")
    ).distinct()
    roles = links.select(F.col("_v").alias("_src"), "_v", "_p", F.lit(True).alias("_cur")).unionByName(
        links.select(F.col("_p").alias("_src"), "_v", "_p", F.lit(False).alias("_cur"))
    )
    sums = wide.groupBy("version", "org", "period").agg(
        F.sum("t_m_revenue").alias("_rev"), F.sum("adjusted_days").alias("_days")
    )
    keyed = sums.join(F.broadcast(roles), sums["version"] == F.col("_src"))
    out = keyed.groupBy(F.col("_v").alias("version"), F.col("_p").alias("previous_version"), "org", "period").agg(
        F.max(F.when(F.col("_cur"), F.col("_rev"))).alias("revenue"),
        F.max(F.when(~F.col("_cur"), F.col("_rev"))).alias("previous_revenue"),
        F.max(F.when(F.col("_cur"), F.col("_days"))).alias("adjusted_days"),
        F.max(F.when(~F.col("_cur"), F.col("_days"))).alias("previous_adjusted_days"),
    )
    return out.select(
        "version", "previous_version", "org", "period", "revenue", "previous_revenue",
        (_z(F.col("revenue")) - _z(F.col("previous_revenue"))).alias("revenue_change"),
        "adjusted_days", "previous_adjusted_days",
        (_z(F.col("adjusted_days")) - _z(F.col("previous_adjusted_days"))).alias("adjusted_days_change"),
    )
