"""Deployment settings shared by every job.

The values here describe the retail company's configured sources and the
warehouse's column limits; every job takes them as overridable parameters.
"""

from __future__ import annotations

import datetime as dt

# The configured branch sources, in configuration order.  Order matters: when
# two branches export the same commodity or dealer number, the dimension keeps
# the row of the branch that comes first here.
SOURCE_BRANCHES: tuple[str, ...] = (
    "Harbor",
    "Hillside",
    "Riverside",
    "Oasis",
    "Northgate",
    "Eastfield",
)

# Default load range of the batch job (both ends inclusive).
LOAD_START = dt.date(2024, 10, 1)
LOAD_END = dt.date(2026, 1, 1)

# Default day loaded by the single-day fact load.
DEFAULT_LOAD_DAY = dt.date(2025, 6, 15)

# Warehouse text column limits, in Unicode code points:
# (table, column) -> maximum length.
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("commodities", "commodity_name", 100),
    ("commodities", "place_of_production", 100),
    ("dealers", "first_name", 50),
    ("dealers", "last_name", 50),
    ("dealers", "phone", 15),
)

# A row exported more than this many hours after the end of its business day
# missed the nightly load and is late.
LATE_AFTER_HOURS = 48
