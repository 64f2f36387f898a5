"""DuckDB SQL that states independently what some jobs return.

Each statement reads the export tables as views named after them (carts,
cart_lines, purchases, commodities, dealers, branches) and uses plain joins
and exact integer arithmetic rather than the Spark plans' as-of and window
shortcuts, so comparing the two checks the plans.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent

_CURRENT_VIEWS = {
    "carts_current": "cur_carts",
    "cart_lines_current": "cur_lines",
    "purchases_current": "cur_purchases",
    "commodities_current": "cur_commodities",
    "dealers_current": "cur_dealers",
}

_BODIES = {
}

# (view, number column, dimension id, other columns) of the first-writer dimensions.
_DIMENSIONS = {
    "dim_commodity_sync": ("cur_commodities", "commodity_no", "commodity_id", "commodity_name, place_of_production"),
    "dim_dealer_sync": ("cur_dealers", "dealer_no", "dealer_id", "first_name, last_name, phone"),
}


def _read(name: str) -> str:
    return (_HERE / name).read_text()


# Reports over the reconciled lines, one statement each in ``reports/``.
_REPORTS = sorted(path.stem for path in (_HERE / "reports").glob("*.sql"))

# Jobs over the current export rows, one statement body each in ``exports/``;
# ``stock_moves`` and ``name_keys`` are shared blocks, not jobs.
_EXPORT_JOBS = sorted(path.stem for path in (_HERE / "exports").glob("*.sql") if path.stem not in ("stock_moves", "name_keys"))


def _star_query() -> str:
    from branchwise.plans.star import REVENUE_BY_CITY_QUARTER_ORIGIN

    views = {
        "dim_branch": "SELECT branch_id, branch_name, city FROM branches",
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes}\n{REVENUE_BY_CITY_QUARTER_ORIGIN}"


_COMPOSED = {
    "dim_branch_seed": lambda: "SELECT branch_id, branch_name, city FROM branches",
    "star_query": _star_query,
}
