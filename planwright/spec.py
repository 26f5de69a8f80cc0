"""Names, labels and special members of the staffing and production forecast cube.

Everything a job needs to know about the shape of the raw exports lives here, so the
operators stay generic: a different cube only needs a different `CubeSpec`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Coordinates of the raw cell export, in file order, with the value column last.
RAW_CELL_COLUMNS = (
    "period_code",
    "version_code",
    "booking_code",
    "org_unit",
    "resource_code",
    "measure_label",
    "value_text",
)

# Raw coordinate column -> tall-cube column.
CELL_RENAMES = {
    "period_code": "period",
    "version_code": "version",
    "booking_code": "project",
    "org_unit": "org",
    "resource_code": "resource",
    "measure_label": "measure",
    "value_text": "value_raw",
}

AXES = ("period", "version", "project", "org", "resource", "measure")

# Tall-cube axis -> raw coordinate column.
AXIS_RAW_COLUMN = {v: k for k, v in CELL_RENAMES.items() if v in AXES}

# Dimension name -> raw edge-list table.
DIMENSION_TABLES = {
    "period": "period_members",
    "version": "version_members",
    "org": "org_members",
    "measure": "measure_members",
    "project": "project_members",
    "resource": "resource_members",
}

# Query name of each built dimension table.
DIMENSION_MODELS = {
    "period": "build_dim_period",
    "version": "build_dim_version",
    "project": "build_dim_project",
    "org": "build_dim_org",
    "resource": "build_dim_resource",
    "measure": "build_dim_measure",
}

RAW_TABLES = (
    "cube_cells",
    "period_members",
    "version_members",
    "org_members",
    "measure_members",
    "project_members",
    "resource_members",
    "title_rates",
    "public_holidays",
)

# The cell key of the monthly table: month plus the four other coordinates.
WIDE_KEYS = ("period", "version", "project", "org", "resource")
CELL = ("version", "project", "org", "resource")

# The 27 measure labels pivoted into the monthly table, in column order.
PIVOTED_MEASURES = (
    "T&M Revenue",
    "T&M Days Produced",
    "Days Booked",
    "Days Consumed",
    "Days Produced + Absences",
    "Absence Days",
    "Days Sold",
    "Days Bought",
    "Days Bought (Remaining)",
    "Days Bought (YTD)",
    "Day Rate Annual",
    "Day Rate Monthly",
    "Buy Rate Annual",
    "Buy Rate Monthly",
    "T&M Days Remaining",
    "T&M Revenue Remaining",
    "Fixed Days Remaining",
    "Fixed Revenue Remaining",
    "Margin T&M",
    "Margin Fixed",
    "Consumed Days Value",
    "Valuation",
    "Valuation Bought",
    "Valuation Sold",
    "Amount Bought (Remaining)",
    "Amount Bought (YTD)",
    "Monthly Headcount",
)


def measure_column(label: str) -> str:
    """Column name of a measure label: lower case, runs of other characters become '_'."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


@dataclass(frozen=True)
class CubeSpec:
    """Special members and labels; the defaults describe the forecast cube's exports."""

    measures: tuple[str, ...] = PIVOTED_MEASURES
    placeholder: str = "~"
    overflow: str = "OVERFLOW"
    leave: str = "LEAVE"
    all_bookings: str = "1"
    fixed_price: str = "Fixed price"
    production: str = "Production"
    simulation: str = "Simulation"
    technical_resources: tuple[str, ...] = ("OVERFLOW", "Resource~")
    future_hire_prefix: str = "TBD"
    technical_projects: tuple[str, ...] = ("1", "~")
    placeholder_org_suffix: str = "-~"
    first_month: str = "2020-01"
    last_month: str = "2030-12"
    holiday_country: str = "FR"
    # Measure labels used by the planning rules.
    revenue: str = "T&M Revenue"
    tm_days: str = "T&M Days Produced"
    booked_days: str = "Days Booked"
    consumed_days: str = "Days Consumed"
    total_days: str = "Total Days"
    total_production: str = "Total Production"
    fixed_cumulative: str = "Fixed Revenue (Cumulative)"
    fixed_remaining: str = "Fixed Revenue Remaining"
    consumed_value: str = "Consumed Days Value"
    presence: str = "Presence"
    day_rate_annual: str = "Day Rate Annual"
    # Rates, headcount and presence are not additive: no roll-up may sum them.
    non_additive: tuple[str, ...] = (
        "Day Rate Annual", "Day Rate Monthly", "Buy Rate Annual", "Buy Rate Monthly",
        "Monthly Headcount", "Presence",
    )
    # Measure families whose values add up over members.
    additive_families: tuple[str, ...] = ("Revenue", "Days", "Remaining", "Margin", "Valuation", "Budget")
    measure_columns: dict = field(default=None, compare=False, hash=False)

    def __post_init__(self):
        object.__setattr__(
            self, "measure_columns", {m: measure_column(m) for m in self.measures}
        )


DEFAULT_SPEC = CubeSpec()
