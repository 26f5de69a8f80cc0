"""Distribution summaries over cube values: rate quantiles and active headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import is_month, year_of
from planwright.spec import DEFAULT_SPEC, CubeSpec


def rate_quantiles(values: DataFrame, resource_dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of `value_num` per job title of the cell's resource.

    `percentile_approx` keeps a mergeable quantile summary per title, built map-side,
    so a title holding most rows is no heavier than any other; its rank error is at
    most n / accuracy. A resource with two titles counts under both.
    """
    titles = (
        resource_dim.filter(F.col("job_title").isNotNull() & (F.col("job_title") != ""))
        .select(F.col("child_member").alias("_resource"), "job_title")
        .distinct()
    )
    rows = values.join(titles, values["resource"] == titles["_resource"])
    q = F.percentile_approx("value_num", [0.5, 0.9], accuracy)
    return rows.groupBy("job_title").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "job_title", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def active_resources(cube: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct resources producing T&M days per version, org and year.

    Counted exactly with two aggregations: (group, resource) pairs first, then pairs
    per group. Both reduce map-side, so no group's rows meet in one task, and the
    count is exact at any size, which is within any estimate's tolerance.
    """
    rows = cube.filter(
        (F.col("measure") == spec.tm_days) & is_month("period") & (F.col("value_num") > 0)
        & F.col("resource").isNotNull()
    )
    pairs = rows.select("version", "org", year_of("period").alias("year"), "resource").distinct()
    return pairs.groupBy("version", "org", "year").agg(F.count(F.lit(1)).alias("active"))
