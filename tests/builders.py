"""Small hand-built extracts for tests. All members, codes and values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwright.sources.raw import CELL_SCHEMA

PROJECT_SCHEMA = (
    "parent_member string, child_member string, edge_weight string, name string, client_id bigint, "
    "client_name string, business_unit string, manager string, is_project string, billing_mode string, "
    "end_date string, is_active string"
)
VERSION_SCHEMA = (
    "parent_member string, child_member string, edge_weight string, alias string, month_name string, "
    "year string, current_month string, previous_version string, next_version string, version_type string"
)
PERIOD_SCHEMA = "parent_member string, child_member string, edge_weight string, working_days double"
EDGE_SCHEMA = "parent_member string, child_member string, edge_weight string"


def cells(spark: SparkSession, rows) -> DataFrame:
    """Raw cells from (period, version, project, org, resource, measure, value_text) tuples."""
    return spark.createDataFrame(rows, CELL_SCHEMA)


def projects(spark: SparkSession, rows) -> DataFrame:
    """Project edges from (parent, child, billing_mode, is_project, end_date) tuples."""
    full = [(p, c, "1.0", f"name {c}", 1, "client", "bu", "manager", isp, mode, end, "1")
            for p, c, mode, isp, end in rows]
    return spark.createDataFrame(full, PROJECT_SCHEMA)


def versions(spark: SparkSession, rows) -> DataFrame:
    """Version edges from (code, current_month, previous_version, version_type) tuples."""
    full = [(kind, code, "1.0", code.lower(), cm[5:7], cm[:4], cm, prev, "", kind) for code, cm, prev, kind in rows]
    return spark.createDataFrame(full, VERSION_SCHEMA)


def months(spark: SparkSession, working: dict[str, float]) -> DataFrame:
    """Period edges: each month under its year, with working days."""
    return spark.createDataFrame(
        [(m[:4], m, "1.0", float(d)) for m, d in working.items()], PERIOD_SCHEMA
    )


def edges(spark: SparkSession, rows) -> DataFrame:
    """Raw edge list from (parent, child, weight) tuples."""
    return spark.createDataFrame(rows, EDGE_SCHEMA)
