"""Dealing out: budgets to the units and months below them, open work to idle people.

Both work in whole hundredths, so that parts always add up to what was dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.values import is_month
from planwright.operators import hierarchy
from planwright.operators.forecasting import booked_on_units, forecast_versions, months_of_people, person_load
from planwright.spec import AXES, DEFAULT_SPEC, CubeSpec

BUDGET_PREFIX = "Budget "
HUNDREDTHS = "decimal(18,0)"


def hundredths(value: Column) -> Column:
    """A number as whole hundredths; NULL where it is too large for 18 digits."""
    return (F.round(value, 2).try_cast("decimal(20,2)") * 100).try_cast(HUNDREDTHS)


def spread_budgets(cube: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Deal budgets entered above the unit and month level down to units and months.

    A budget of a consolidated organisation, for a month or a year, goes to every leaf unit
    below it; one of a leaf unit for a year goes to that unit's months. Parts are
    proportional to the version's total production (total days for budgets in days) of the
    unit and month, a negative one counting as 0, or equal where there is none at all. They
    are cut to hundredths; what is left goes singly to the largest cut-off parts.
    """
    measures = F.col("measure").isin(spec.total_production, spec.total_days) | F.col("measure").startswith(BUDGET_PREFIX)
    complete = F.lit(True)
    for axis in AXES:
        complete &= F.col(axis).isNotNull()
    cells = (
        cube.where(measures & complete & (F.col("project") != spec.all_bookings) & F.col("value_num").isNotNull())
        .groupBy(*AXES)
        .agg(hundredths(F.max("value_num")).alias("value"))
        .groupBy("version", "measure", "org", "period")
        .agg(F.sum("value").cast(HUNDREDTHS).alias("value"))
    )
    leaves = hierarchy.leaf_closure(org_dim).select("node", "leaf", F.lit(True).alias("above"))
    leaves = leaves.unionByName(hierarchy.leaves_of(org_dim).select(F.col("member").alias("node"), F.col("member").alias("leaf"), F.lit(False).alias("above")))
    month = is_month("period") & F.col("period").rlike("^[0-9]{4}-[0-9]{2}")
    year = F.col("period").rlike(r"^[0-9]{4}\z")
    months = F.when(month, F.array("period")).otherwise(
        F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.concat("period", F.lit("-"), F.lpad(m.cast("string"), 2, "0")))
    )
    targets = (
        cells.where(F.col("measure").startswith(BUDGET_PREFIX) & (month | year))
        .join(F.broadcast(leaves), F.col("org") == F.col("node"))  # the organisation chart is small
        .where(F.col("above") | year)
        .select(
            "version", "measure", F.col("org").alias("entered_org"), F.col("period").alias("entered_period"), F.col("leaf").alias("org"),
            F.explode(months).alias("period"), F.col("value").alias("amount"),
            F.when(F.col("measure").endswith("Days"), spec.total_days).otherwise(spec.total_production).alias("by"),
        )
    )
    weights = cells.where(F.col("measure").isin(spec.total_production, spec.total_days)).select(
        "version", F.col("measure").alias("by"), "org", "period", F.greatest("value", F.lit(0)).alias("weight")
    )
    entry = ["version", "measure", "entered_org", "entered_period"]
    whole = Window.partitionBy(*entry)  # the leaf units of one node times twelve months at most
    weighed = targets.join(weights, ["version", "by", "org", "period"], "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    weighed = weighed.withColumn("weight", F.when(F.sum("weight").over(whole) > 0, F.col("weight")).otherwise(1).cast(HUNDREDTHS))
    weighed = weighed.withColumn("weights", F.sum("weight").over(whole).cast(HUNDREDTHS))
    product = (F.abs("amount") * F.col("weight")).cast("decimal(38,0)")
    cut = weighed.withColumns({"part": F.call_function("div", product, F.col("weights")), "rest": product % F.col("weights")})
    left = F.abs("amount") - F.sum("part").over(whole)
    place = F.row_number().over(whole.orderBy(F.desc("rest"), "org", "period"))
    share = F.col("part") + F.when(place <= left, 1).otherwise(0)

    def amount(value: Column) -> Column:
        return (value.cast(HUNDREDTHS) / 100).cast("decimal(18,2)")

    return cut.select(*entry, "org", "period", amount(F.col("amount")).alias("amount"), amount(F.signum("amount") * share).alias("share"))


def propose_staffing(
    pivot: DataFrame, resource_dim: DataFrame, org_dim: DataFrame, version_dim: DataFrame, holidays: DataFrame,
    spec: CubeSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Which idle people take over planned work that nobody is named for, per forecast, unit and later month.

    The open days of projects lie end to end on a line, most days first, and the idle days of
    the unit's people along the same line. A person takes over the stretch of a project that
    lies beside their own, so a group deals the smaller of its open and idle days.
    """
    group = ["version", "org", "period"]
    versions = forecast_versions(version_dim, spec).select("version", "current_month")
    later = F.col("period") > F.col("current_month")
    nobody = (F.col("resource") == spec.overflow) | F.col("resource").startswith(spec.future_hire_prefix)
    open_work = (
        booked_on_units(pivot, org_dim, spec)
        .where(nobody & (F.col("project") != spec.leave))
        .join(F.broadcast(versions), "version")
        .where(later)
        .groupBy(*group, F.col("project").alias("name"))
        .agg(hundredths(F.sum("days_booked")).cast("bigint").alias("days"))
        .where(F.col("days") > 0)
    )
    wanted = open_work.select(*group).distinct()
    people = months_of_people(wanted, resource_dim, org_dim, holidays)
    load = person_load(pivot, org_dim, spec)
    free = F.col("capacity") - F.coalesce("booked", F.lit(0.0)) - F.coalesce("absent", F.lit(0.0))
    idle = (
        people.join(load, ["version", "resource", "period"], "left")
        .select(*group, F.col("resource").alias("name"), hundredths(free).cast("bigint").alias("days"))
        .where(F.col("days") > 0)
    )

    def line(parts: DataFrame, side: str) -> DataFrame:
        """The places where a part begins, and the end of the line, where nobody follows."""
        order = Window.partitionBy(*group).orderBy(F.desc("days"), "name")
        placed = parts.withColumn("end", F.sum("days").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        starts = placed.select(*group, (F.col("end") - F.col("days")).alias("at"), F.struct("name").alias(side))
        return starts.unionByName(
            placed.groupBy(*group).agg(F.max("end").alias("at")).withColumn(side, F.struct(F.lit(None).cast("string").alias("name")))
        )

    marks = line(open_work, "work").unionByName(line(idle, "person"), allowMissingColumns=True)
    along = Window.partitionBy(*group).orderBy("at", F.col("work").isNull())
    before = along.rowsBetween(Window.unboundedPreceding, 0)
    stretches = marks.select(
        *group,
        F.last("person", ignorenulls=True).over(before)["name"].alias("resource"),
        F.last("work", ignorenulls=True).over(before)["name"].alias("project"),
        (F.lead("at").over(along) - F.col("at")).alias("length"),
    )
    return stretches.where((F.col("length") > 0) & F.col("resource").isNotNull() & F.col("project").isNotNull()).select(
        *group, "resource", "project", (F.col("length") / 100).alias("days")
    )
