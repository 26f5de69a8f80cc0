"""The upstream export steps restated on tables: base-cell extract and level flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.operators.hierarchy import leaves_of


def base_cells(cube: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Cells holding a real non-zero value on base members of all six axes.

    A base member is a child that is never a parent; NULL coordinates are not base.
    One semi join per axis against that axis's leaves.
    """
    out = cube.filter(F.col("value_num").isNotNull() & (F.col("value_num") != 0))
    for axis, edges in dims.items():
        leaves = leaves_of(edges).withColumnRenamed("member", f"_{axis}_leaf")
        out = out.join(leaves, out[axis] == leaves[f"_{axis}_leaf"], "left_semi")
    return out


def levels_to_edges(levels: DataFrame, level_columns: list[str], attributes: list[str] | None = None,
                    weight_column: str | None = None) -> DataFrame:
    """Flatten a level-form hierarchy (one column per level, top first) into distinct edges.

    The parent of a member is the nearest filled level above it, or '' at the top. A
    row's weight and `attributes` belong to the edge that ends at its deepest level. An
    edge that no row ends at has weight 1.0 and empty attributes.
    """
    attributes = attributes or []
    filled = F.filter(F.array(*level_columns), lambda m: m.isNotNull() & (m != ""))
    weight = F.col(weight_column) if weight_column else F.lit("1.0")
    rows = levels.select(filled.alias("_path"), weight.alias("edge_weight"), *attributes).filter(F.size("_path") > 0)
    last = F.element_at("_path", -1).alias("child_member")
    above = F.when(F.size("_path") > 1, F.element_at("_path", -2)).otherwise(F.lit("")).alias("parent_member")
    ended = rows.select(above, last, "edge_weight", *attributes).distinct()
    pairs = F.transform(
        F.slice("_path", F.lit(1), F.size("_path") - 1),
        lambda m, i: F.struct(F.when(i > 0, F.get("_path", i - 1)).otherwise(F.lit("")).alias("parent_member"), m.alias("child_member")),
    )
    upper = rows.select(F.inline(pairs)).distinct().join(ended, ["parent_member", "child_member"], "left_anti")
    return ended.unionByName(upper.select("*", F.lit("1.0").alias("edge_weight"), *[F.lit("").alias(a) for a in attributes]))
