"""Data-quality checks for Spark tables.

Start with ``check_table`` for a table in the catalog or ``run_checks`` for any DataFrame.
"""

from tablevet.config import CheckSpec, Limits
from tablevet.errors import (
    AuditError,
    ColumnClashError,
    EmptyScopeError,
    MissingColumnError,
    TableLoadError,
    UnreadableTableError,
)
from tablevet.operators.scope import PerKey
from tablevet.plans.checks import CHECK_NAMES
from tablevet.plans.configs import guard_configs, run_configs
from tablevet.plans.report import emit_json, metric_rows, to_dict
from tablevet.plans.suite import check_table, plan_checks, run_checks

__all__ = [
    "CHECK_NAMES",
    "AuditError",
    "CheckSpec",
    "ColumnClashError",
    "EmptyScopeError",
    "Limits",
    "MissingColumnError",
    "PerKey",
    "TableLoadError",
    "UnreadableTableError",
    "check_table",
    "emit_json",
    "guard_configs",
    "metric_rows",
    "plan_checks",
    "run_checks",
    "run_configs",
    "to_dict",
]
