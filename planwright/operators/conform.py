"""Conform raw extracts into the tall cube and the six dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import parse_number
from planwright.spec import CELL_RENAMES, DEFAULT_SPEC, CubeSpec

EDGE_RENAMES = {"parent_member": "parent", "child_member": "child", "edge_weight": "weight"}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the listed source columns under their new names; unlisted columns are dropped."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def build_cube(cells: DataFrame, spec: CubeSpec = DEFAULT_SPEC) -> DataFrame:
    """The tall cube: renamed coordinates, the value text, its number; placeholder period dropped.

    NULL periods go too, as a comparison with NULL is never true. Every other row is
    kept as exported, repeats and unknown members included.
    """
    return (
        rename_columns(cells, CELL_RENAMES)
        .filter(F.col("period") != spec.placeholder)
        .withColumn("value_num", parse_number("value_raw"))
    )


def distinct_parents(edges: DataFrame, parent: str = "parent_member") -> DataFrame:
    """Distinct parents that are neither NULL nor empty: the consolidated members."""
    return (
        edges.select(F.col(parent).alias("member"))
        .filter(F.col("member").isNotNull() & (F.col("member") != ""))
        .distinct()
    )


def classify_nodes(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Add `type`: 'C' when the child hangs something below it, else 'N'. Every edge is kept."""
    parents = distinct_parents(edges, parent).withColumn("_has_children", F.lit(True))
    return (
        edges.join(parents, edges[child] == parents["member"], "left")
        .withColumn("type", F.when(F.col("_has_children"), F.lit("C")).otherwise(F.lit("N")))
        .drop("member", "_has_children")
    )


def build_dimension(raw_edges: DataFrame) -> DataFrame:
    """A dimension table: parent, child, weight, every attribute as exported, then `type`."""
    attrs = [c for c in raw_edges.columns if c not in EDGE_RENAMES]
    renamed = raw_edges.select(
        [F.col(src).alias(dst) for src, dst in EDGE_RENAMES.items()] + [F.col(f"`{a}`") for a in attrs]
    )
    return classify_nodes(renamed).select("parent", "child", "weight", *attrs, "type")