"""Reference SQL for queries whose result plain SQL can state, kept as .sql files beside this module.

Each file is DuckDB SQL over the raw tables registered as views under their own
names (cube_cells, period_members, ...). A file may start with a line
`-- with: a b c` naming shared fragments (`a.sql`, ...), each a SELECT, which are
put in front of the statement as common table expressions in that order.
"""

from __future__ import annotations

from importlib import resources

# query name -> .sql file stating its result
SQL_FILES: dict[str, str] = {
    "build_cube": "conformed_cells.sql",
    "build_dim_period": "period_dimension.sql",
    "build_dim_version": "version_dimension.sql",
    "build_dim_project": "project_dimension.sql",
    "build_dim_resource": "resource_dimension.sql",
    "build_dim_measure": "measure_dimension.sql",
    "wide_pivot": "monthly_measures.sql",
    "wide_enrich": "enriched_monthly_rows.sql",
    "wide_theoretical": "monthly_theoretical_measures.sql",
    "wide_ytd": "monthly_year_to_date.sql",
    "build_wide_cube": "monthly_table.sql",
    "descendants": "org_descendants.sql",
    "subtree_cells": "subtree_leaf_cells.sql",
    "consolidate_leaves": "org_node_leaf_totals.sql",
    "consolidate_weighted": "org_node_weighted_totals.sql",
    "period_hierarchy": "calendar_month_edges.sql",
    "version_chain": "version_codes.sql",
    "measure_coverage": "measure_catalogue_coverage.sql",
    "check_parse_rate": "parse_rate_by_measure.sql",
    "check_additivity": "mixed_grain_groups.sql",
    "check_join_fanout": "lookup_fanout.sql",
    "orphan_members": "orphan_coordinates.sql",
    "duplicate_cells": "repeated_cells.sql",
    "current_version": "current_version_pick.sql",
    "read_stored_total": "stored_year_cells.sql",
    "exclude_members": "cells_without_technical_members.sql",
    "leaf_members": "dimension_leaves.sql",
    "members_where": "active_fixed_price_projects.sql",
    "scenario_filter": "production_cells.sql",
    "total_by_label": "revenue_by_person_label.sql",
    "total_by_attribute": "fixed_price_booked_days_by_name.sql",
    "total_by_axis": "revenue_by_org.sql",
    "order_totals": "ranked_revenue_by_org.sql",
    "extract_base_cells": "base_member_cells.sql",
    "approx_active_resources": "active_producers.sql",
    "fixed_current": "fixed_current_month.sql",
    "fixed_future": "fixed_future_months.sql",
    "fixed_past": "fixed_past_months.sql",
    "cumulative_alias": "month_and_stored_cumulative.sql",
    "ytd_in_version_year": "ytd_within_version_year.sql",
    "year_to_go": "revenue_still_to_come.sql",
    "annual_forecast": "own_year_forecast.sql",
    "day_rate_december": "december_rate_fallback.sql",
    "overflow_days": "overflow_day_balance.sql",
    "overflow_production": "overflow_production_balance.sql",
    "days_and_absences": "worked_and_absent_days.sql",
    "value_days": "valued_days.sql",
    "team_day_rate": "team_rate.sql",
    "team_utilization": "team_capacity_use.sql",
    "annual_total": "yearly_cell_totals.sql",
    "fixed_cumulative": "fixed_price_running_output.sql",
    "compare_versions": "revenue_beside_previous_version.sql",
    "forecast_revision_report": "client_forecast_revision.sql",
    "client_margin_ranking": "top_client_margins.sql",
    "resource_production_current": "ranked_person_revenue.sql",
    "refresh_version_partition": "version_partition_keys.sql",
    "validate_raw_cells": "quarantined_cells.sql",
    "allocate_to_children": "sub_project_allocation.sql",
    "stored_total_drift": "stored_totals_against_months.sql",
    "version_revision_by_unit": "unit_revision_between_versions.sql",
    "hierarchy_closure": "dimension_closure.sql",
    "hierarchy_cycles": "dimension_cycles.sql",
    "leaf_fact_coverage": "leaves_with_and_without_cells.sql",
    "budget_variance": "yearly_budget_lines.sql",
    "days_forecast": "production_days_by_month.sql",
    "forecast_accuracy": "forecast_misses_by_horizon.sql",
    "project_backlog": "work_left_by_project.sql",
    "staffing_load": "booked_days_against_capacity.sql",
    "stored_total_drift_by_member": "stored_totals_against_members.sql",
    "repair_raw_cells": "mended_cells.sql",
    "assignment_periods": "work_without_a_break.sql",
    "unusual_values": "values_far_from_the_team.sql",
    "store_version_changes": "changes_since_base_version.sql",
    "consolidate_all_axes": "yearly_node_combinations.sql",
    "check_leaf_total_mix": "totals_beside_leaves.sql",
    "stream_node_totals": "org_node_monthly_totals.sql",
    "merge_total_changes": "org_node_monthly_totals.sql",
    "revision_bridge": "why_revenue_moved.sql",
    "budget_spread": "budget_parts.sql",
    "staffing_proposal": "idle_people_for_open_work.sql",
}


def _folder():
    return resources.files("planwright.plans") / "sql"


def assemble(text: str, folder=None) -> str:
    """Put the fragments named on a leading `-- with:` line in front of the statement."""
    folder = folder or _folder()
    lines = text.lstrip().splitlines()
    if not lines or not lines[0].startswith("-- with:"):
        return text
    names = lines[0][len("-- with:"):].split()
    rest = [line for line in lines[1:] if not line.startswith("--")]
    body = "\n".join(rest).lstrip()
    ctes = [f"{n} AS (\n{(folder / f'{n}.sql').read_text()}\n)" for n in names]
    head = body[:14].upper()
    if head.startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    if head.startswith("WITH"):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[len("WITH"):].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def statement(file: str, folder=None) -> str:
    folder = folder or _folder()
    return assemble((folder / file).read_text(), folder)


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    return {name: statement(file) for name, file in SQL_FILES.items()}
