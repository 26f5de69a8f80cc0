"""Slices, member filters and totals over the tall cube, as a reader of the cube asks them.

The usual question is answered as: current version -> slice -> exclude technical
members -> total per label or per node -> order. Measures carry different units, so a
total is always for one measure, one version and one period grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import is_month
from planwright.operators.ranking import rank_rows
from planwright.spec import DEFAULT_SPEC, CubeSpec


def current_version(version_dim: DataFrame, as_of: dt.date, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """The default version for a date: latest Production version whose current month is not after it.

    Ties on the current month go to the greatest version code, so the answer never
    depends on row order. One row, or none when no version qualifies.
    """
    month = as_of.strftime("%Y-%m")
    return (
        version_dim.filter((F.col("version_type") == spec.production) & (F.col("current_month") <= month))
        .select(F.col("child_member").alias("version"), "current_month")
        .distinct()
        .orderBy(F.col("current_month").desc(), F.col("version").desc())
        .limit(1)
    )


def slice_cube(cube: DataFrame, measure: str, version: str | Column, first_month: str | None = None,
               last_month: str | None = None, **members: str) -> DataFrame:
    """One measure of one version over a range of months, optionally narrowed on any axis.

    `version` may be a column (such as a join to `current_version`) or a code.
    Stored year and cumulative nodes are not months and are left out.
    """
    cond = (F.col("measure") == measure) & is_month("period")
    if isinstance(version, str):
        cond = cond & (F.col("version") == version)
    if first_month is not None:
        cond = cond & (F.col("period") >= first_month)
    if last_month is not None:
        cond = cond & (F.col("period") <= last_month)
    for axis, member in members.items():
        cond = cond & (F.col(axis) == member)
    return cube.filter(cond)


def slice_current(cube: DataFrame, version_dim: DataFrame, as_of: dt.date, measure: str,
                  first_month: str | None = None, last_month: str | None = None,
                  spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """The slice for the current version of `as_of`.

    The version is looked up first, so that the scan of the cube can skip all others.
    """
    chosen = current_version(version_dim, as_of, spec).first()
    if chosen is None:
        return cube.limit(0)
    return slice_cube(cube, measure, chosen["version"], first_month, last_month)


def read_stored_total(cube: DataFrame, period: str, version: str, measure: str) -> DataFrame:
    """An existing year, cumulative or consolidated cell as stored, without summing its parts."""
    return cube.filter((F.col("period") == period) & (F.col("version") == version) & (F.col("measure") == measure))


def exclude_members(cube: DataFrame, org_dim: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop technical and consolidated members before totals.

    Gone: overflow, placeholder and future-hire resources; the all-bookings and
    placeholder projects; placeholder orgs and every org that has members below it;
    rows with no org, project or resource.
    """
    keep = (
        F.col("org").isNotNull() & F.col("project").isNotNull() & F.col("resource").isNotNull()
        & ~F.col("resource").isin(*spec.technical_resources)
        & ~F.col("resource").startswith(spec.future_hire_prefix)
        & ~F.col("project").isin(*spec.technical_projects)
        & ~F.col("org").endswith(spec.placeholder_org_suffix)
    )
    totals = (
        org_dim.select(F.col("parent_member").alias("_org"))
        .filter(F.col("_org").isNotNull() & (F.col("_org") != ""))
        .distinct()
    )
    kept = cube.filter(keep)
    return kept.join(totals, kept["org"] == F.col("_org"), "left_anti")


def scenario_filter(cube: DataFrame, version_dim: DataFrame, kind: str) -> DataFrame:
    """Cells of versions of one kind ('Production' or 'Simulation'); unknown versions dropped."""
    versions = (
        version_dim.filter(F.col("version_type") == kind).select(F.col("child_member").alias("_version")).distinct()
    )
    return cube.join(F.broadcast(versions), cube["version"] == F.col("_version"), "left_semi")


def members_where(dim: DataFrame, predicate: Column) -> DataFrame:
    """Distinct members with at least one edge satisfying `predicate`."""
    return dim.filter(predicate).select(F.col("child_member").alias("member")).distinct()


def member_labels(dim: DataFrame, label: str, predicate: Column | None = None,
                  leaves_only: bool = False) -> DataFrame:
    """Distinct (member, label) pairs; a member with two labels appears under both."""
    edges = dim if predicate is None else dim.filter(predicate)
    pairs = edges.select(F.col("child_member").alias("_member"), F.col(label).alias("label")).distinct()
    if leaves_only:
        parents = (
            dim.select(F.col("parent_member").alias("_member"))
            .filter(F.col("_member").isNotNull() & (F.col("_member") != ""))
            .distinct()
        )
        pairs = pairs.join(parents, "_member", "left_anti")
    return pairs


def total_by_label(cells: DataFrame, axis: str, labels: DataFrame) -> DataFrame:
    """Sum `value_num` per label of the cell's member on `axis`; namesakes merge.

    Cells are first summed per member (map-side), so the label join sees one row per
    member however many cells a hot member holds.
    """
    per_member = cells.groupBy(F.col(axis).alias("_m")).agg(F.sum("value_num").alias("_v"))
    lookup = labels
    joined = per_member.join(lookup, per_member["_m"] == lookup["_member"])
    return joined.groupBy("label").agg(F.sum("_v").alias("total"))


def total_by_axis(cells: DataFrame, axis: str) -> DataFrame:
    """Sum and count a slice per member of one axis; NULL members form their own row."""
    return cells.groupBy(axis).agg(F.sum("value_num").alias("total"), F.count(F.lit(1)).alias("cells"))


def order_totals(totals: DataFrame, key: str, value: str = "total", name: str = "rank") -> DataFrame:
    """Rank totals largest first, NULL totals last, ties by key ascending with NULL keys last."""
    return rank_rows(totals, [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()], name)


def total_by_attribute(cells: DataFrame, axis: str, dim: DataFrame, predicate: Column, label: str) -> DataFrame:
    """Sum over members chosen by an attribute, per member label (e.g. days on fixed-price projects)."""
    return total_by_label(cells, axis, member_labels(dim, label, predicate=predicate))
