"""Reviews of a forecast before it is published: why it moved, who works where until when, odd values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.functions.values import is_month, month_of, year_of
from planwright.operators.forecasting import booked_on_units, forecast_versions
from planwright.session import partitions_for
from planwright.spec import AXES, DEFAULT_SPEC, CubeSpec

BRIDGE = ("days_effect", "rate_effect", "new_work", "lost_work", "other")


def revision_bridge(pivot: DataFrame, version_dim: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Each unit's revenue forecast for the version's year beside the previous forecast, and what moved it.

    Work in both forecasts moved by its days (at the old day rate) and by its day rate (over
    the new days), or otherwise where days are missing; other work is new or lost. The five
    effects add up to the move.
    """
    versions = forecast_versions(version_dim).where(F.col("previous_version") != "").withColumn("year", year_of("current_month"))
    own = versions.select(F.col("version").alias("source"), "year", F.col("version").alias("forecast"), F.lit(True).alias("is_new"))
    before = versions.select(F.col("previous_version").alias("source"), "year", F.col("version").alias("forecast"), F.lit(False).alias("is_new"))
    years = (
        booked_on_units(pivot, org_dim)
        .groupBy("version", year_of("period").alias("year"), "org", "project", "resource")
        .agg(F.sum("t_m_revenue").alias("revenue"), F.sum("t_m_days_produced").alias("days"))
        .withColumnRenamed("version", "source")
    )
    seen = years.join(F.broadcast(own.unionByName(before)), ["source", "year"])

    def side(column: str, new: bool) -> Column:
        return F.max(F.when(F.col("is_new") == new, F.col(column)))

    work = (
        seen.groupBy("forecast", "org", "project", "resource")
        .agg(
            side("revenue", True).alias("r1"), side("revenue", False).alias("r0"),
            side("days", True).alias("d1"), side("days", False).alias("d0"),
        )
        .where(F.coalesce("r1", "r0").isNotNull())
    )
    r1, r0, d1, d0 = map(F.col, ("r1", "r0", "d1", "d0"))
    both = r1.isNotNull() & r0.isNotNull()
    rated = both & (d1 > 0) & (d0 > 0)
    effects = {
        "previous": r0,
        "days_effect": F.when(rated, (d1 - d0) * r0 / d0),
        "rate_effect": F.when(rated, (r1 / d1 - r0 / d0) * d1),
        "new_work": F.when(r0.isNull(), r1),
        "lost_work": F.when(r1.isNull(), -r0),
        "other": F.when(both & ~F.coalesce(rated, F.lit(False)), r1 - r0),
        "current": r1,
    }
    sums = work.groupBy(F.col("forecast").alias("version"), "org").agg(
        *[F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 2).alias(name) for name, effect in effects.items()]
    )
    return sums.join(F.broadcast(versions.select("version", "previous_version")), "version").select(
        "version", "org", "previous_version", "previous", *BRIDGE, "current"
    )


def assignment_periods(pivot: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """From when to when each person works on a project without a break, and how many months they are free afterwards.

    A person's months of one version are as many as the calendar has, so the windows stay small.
    """
    named = ~(F.col("resource").isin(*spec.technical_resources) | F.col("resource").startswith(spec.future_hire_prefix))
    months = (
        booked_on_units(pivot, org_dim, spec)
        .where(named & F.col("version").isNotNull() & ~F.col("project").isin(*spec.technical_projects, spec.leave))
        .groupBy("version", "resource", "project", "period")
        .agg(F.sum("days_booked").alias("days"))
        .where(F.col("days") > 0)
        .withColumn("month", (year_of("period").cast("int") * 12 + month_of("period").cast("int")))
    )
    person = Window.partitionBy("version", "resource").orderBy("month")
    work = Window.partitionBy("version", "resource", "project").orderBy("month")
    # the next month with any booking, the same for all projects of a month
    later = F.min("month").over(person.rangeBetween(1, Window.unboundedFollowing))
    runs = months.withColumns({"next": later, "run": F.col("month") - F.row_number().over(work)})
    return runs.groupBy("version", "resource", "project", "run").agg(
        F.min("period").alias("first_month"),
        F.max("period").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("days").alias("days"),
        (F.max_by("next", "month") - F.max("month") - 1).cast("int").alias("free_months"),
    ).drop("run")


def unusual_values(cube: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC, width: float = 3.0) -> DataFrame:
    """Monthly values more than `width` times the middle half's spread away from the middle half of their team's values.

    A team is a version, organisation and measure. Its quartiles are exact: equal values are
    counted first, and only distinct values pass through the window. One shuffle by team
    serves all steps.
    """
    complete = F.lit(True)
    for axis in AXES:
        complete &= F.col(axis).isNotNull()
    cells = booked_on_units(cube.where(is_month("period") & complete & F.col("value_num").isNotNull()), org_dim, spec)
    team = ["version", "org", "measure"]
    cells = cells.where(F.col("resource") != spec.overflow).select(*AXES, "value_num").repartition(partitions_for(cube), *team)
    cells = cells.groupBy(*AXES).agg(F.max("value_num").alias("value"))
    counts = cells.groupBy(*team, "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*team).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    total = counts.groupBy(*team).agg(F.sum("n").alias("total"))
    ranked = counts.withColumn("upto", upto).join(total, team)
    quartiles = ranked.groupBy(*team).agg(
        *[F.min(F.when(F.col("upto") * 4 >= F.col("total") * k, F.col("value"))).alias(f"q{k}") for k in (1, 3)]
    )
    spread = F.col("q3") - F.col("q1")
    limits = quartiles.where(spread > 0).select(*team, (F.col("q1") - width * spread).alias("low"), (F.col("q3") + width * spread).alias("high"))
    return (
        cells.join(limits, team)
        .where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
        .select("version", "org", "measure", "project", "resource", "period", "value", "low", "high")
    )
